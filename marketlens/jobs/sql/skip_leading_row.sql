-- The intraday lines without one row of the smallest line id.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (ORDER BY order_item_id) AS rn FROM order_lines_hourly
) t WHERE rn > 1
