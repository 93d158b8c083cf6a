-- SKUs viewed in the last week with no fulfilled sale in 60 days.
SELECT sku, CAST(SUM(ipv) AS BIGINT) AS pageview FROM sku_traffic WHERE ds >= '20250825'
GROUP BY sku
HAVING SUM(ipv) > 0 AND sku NOT IN (
    SELECT sku FROM order_lines
    WHERE ds = '20250831' AND fulfillment_create_date >= TIMESTAMPTZ '2025-07-03 00:00:00+00' AND is_fulfilled = 1
)
