-- Slope of log weekly lines on log weekly mean price, both less the SKU's own means.
WITH once AS (
    SELECT DISTINCT ON (order_item_id) category1, sku, paid_price, order_create_date::DATE AS day FROM order_lines
    WHERE ds = '20250831' AND b2b = 0 AND paid_price > 0 AND order_create_date::DATE BETWEEN date '2025-03-03' AND date '2025-08-31'
),
weekly AS (
    SELECT category1, sku, ln(avg(paid_price)) AS x, ln(count(*)) AS y FROM once GROUP BY category1, sku, date_trunc('week', day)
),
differences AS (
    SELECT category1, sku, x - avg(x) OVER own AS x, y - avg(y) OVER own AS y FROM weekly WINDOW own AS (PARTITION BY category1, sku)
)
SELECT category1, count(*), count(DISTINCT sku), CASE WHEN max(abs(x)) > 1e-12 THEN sum(x * y) / sum(x * x) END
FROM differences GROUP BY category1
