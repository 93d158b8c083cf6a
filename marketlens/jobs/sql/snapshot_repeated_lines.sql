-- (ds, line) pairs stored more than once.
SELECT ds, order_item_id, COUNT(*) AS copies, MAX(nmv) AS nmv, MAX(gmv) AS gmv
FROM order_lines GROUP BY ds, order_item_id HAVING COUNT(*) > 1
