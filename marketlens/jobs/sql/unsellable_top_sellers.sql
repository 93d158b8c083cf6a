-- SKUs sold in the last 60 days that cannot be bought now.
WITH s AS (
    SELECT sku, CAST(SUM(net_item) AS BIGINT) AS items, CAST(SUM(nmv * exchange_rate_current) AS DOUBLE) AS nmv
    FROM order_lines
    WHERE ds = '20250831' AND fulfillment_create_date >= TIMESTAMPTZ '2025-07-03 00:00:00+00'
      AND is_fulfilled = 1 AND b2b = 0
    GROUP BY sku
)
SELECT s.sku, s.items, s.nmv, s.sku IN (SELECT sku FROM sku_catalog) AS in_catalog
FROM s
WHERE s.sku NOT IN (
    SELECT sku FROM sku_catalog WHERE is_visible = 1 AND is_purchasable = 1 AND stock_available > 0
)
