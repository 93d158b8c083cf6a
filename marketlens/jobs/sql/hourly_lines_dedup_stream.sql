-- Each intraday line once.
SELECT DISTINCT order_item_id, sales_order_id, sku, order_create_date, paid_price, unit_price
FROM order_lines_hourly
