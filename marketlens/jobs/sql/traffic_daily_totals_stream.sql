-- Page view and visitor totals and row counts per SKU and day.
SELECT sku, ds, CAST(SUM(ipv) AS BIGINT) AS ipv, CAST(SUM(uv) AS BIGINT) AS uv, COUNT(*) AS rows
FROM sku_traffic GROUP BY sku, ds
