-- Intraday lines loaded more than once.
SELECT order_item_id, COUNT(*) AS copies, MAX(order_create_date) AS order_create_date
FROM order_lines_hourly GROUP BY order_item_id HAVING COUNT(*) > 1
