-- First and last order time, lifetime net items and distinct shops per SKU.
SELECT sku, MIN(order_create_date) AS first_order, MAX(order_create_date) AS last_order,
    CAST(SUM(net_item) AS BIGINT) AS items, COUNT(DISTINCT shop_account_name) AS shops
FROM order_lines WHERE ds = '20250831'
GROUP BY sku
