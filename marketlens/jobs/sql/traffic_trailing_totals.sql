-- Page views per SKU from seven days before the run on, no upper bound.
SELECT sku, CAST(SUM(ipv) AS BIGINT) AS pageview FROM sku_traffic WHERE ds >= '20250825' GROUP BY sku
