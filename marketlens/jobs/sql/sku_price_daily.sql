-- Daily lowest, highest and average paid price per SKU.
SELECT sku, CAST((order_create_date AT TIME ZONE 'UTC') AS DATE) AS day, COUNT(*) AS lines, MIN(paid_price) AS min_paid,
    MAX(paid_price) AS max_paid, CAST(SUM(paid_price) AS DOUBLE) / NULLIF(CAST(COUNT(paid_price) AS DOUBLE), 0) AS avg_paid,
    MIN(CAST(paid_price AS DOUBLE) / CAST(unit_price AS DOUBLE)) FILTER (WHERE unit_price > 0) AS min_ratio
FROM order_lines WHERE ds = '20250831'
GROUP BY ALL
