-- Days that the stock of approved campaign SKUs lasts at their sales pace of 60 days.
WITH entries AS (SELECT DISTINCT sku FROM campaign_skus WHERE master_campaign_id = 10215 AND campaign_sku_status = 2),
stock AS (SELECT sku, max(stock_available) AS stock FROM sku_catalog WHERE is_visible = 1 AND is_purchasable = 1 AND stock_available > 0 GROUP BY sku),
sold AS (
    SELECT sku, sum(net_item) AS items
    FROM (SELECT DISTINCT ON (order_item_id) * FROM order_lines WHERE ds = '20250831')
    WHERE is_fulfilled = 1 AND b2b = 0 AND fulfillment_create_date >= '2025-07-03 00:00:00+00' AND fulfillment_create_date < '2025-09-01 00:00:00+00'
    GROUP BY sku
)
SELECT sku, coalesce(stock, 0), coalesce(items, 0)::BIGINT, CASE WHEN items > 0 THEN coalesce(stock, 0) / (items / 60.0::DOUBLE) END
FROM entries LEFT JOIN stock USING (sku) LEFT JOIN sold USING (sku)
