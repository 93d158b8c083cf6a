-- Pairs of SKUs in two or more common orders, against what chance would give.
WITH items AS (SELECT DISTINCT sales_order_id, sku FROM order_lines WHERE ds = '20250831' AND is_fulfilled = 1 AND b2b = 0),
per_sku AS (SELECT sku, count(*) AS orders FROM items GROUP BY sku),
pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_together
    FROM items a JOIN items b ON a.sales_order_id = b.sales_order_id AND a.sku < b.sku
    GROUP BY ALL HAVING count(*) > 1
)
SELECT sku_a, sku_b, orders_together, a.orders, b.orders,
    orders_together * (SELECT count(DISTINCT sales_order_id) FROM items)::DOUBLE / (a.orders::DOUBLE * b.orders)
FROM pairs JOIN per_sku a ON a.sku = sku_a JOIN per_sku b ON b.sku = sku_b
