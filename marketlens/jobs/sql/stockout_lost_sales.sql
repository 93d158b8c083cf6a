-- Sales lost in August on days when a SKU could not be bought, at its pace on sellable days.
WITH days AS (
    SELECT sku, ds, coalesce(bool_or(is_visible = 1 AND is_purchasable = 1 AND stock_available > 0), false) AS sellable
    FROM sku_catalog_daily WHERE ds BETWEEN '20250801' AND '20250831' GROUP BY sku, ds
),
lines AS (
    SELECT DISTINCT ON (order_item_id) sku, strftime(order_create_date, '%Y%m%d') AS ds, net_item, nmv * exchange_rate_current AS value
    FROM order_lines WHERE ds = '20250831' AND b2b = 0
),
sold AS (
    SELECT sku, sum(net_item) AS items, sum(value) AS value
    FROM lines JOIN days USING (sku, ds) WHERE sellable GROUP BY sku
),
counts AS (
    SELECT sku, count(*) FILTER (sellable) AS sellable_days, date '2025-08-31' - strptime(min(ds), '%Y%m%d')::DATE + 1 AS listed_days
    FROM days GROUP BY sku
)
SELECT sku, sellable_days, listed_days - sellable_days AS lost_days, coalesce(items, 0)::BIGINT, coalesce(value, 0)::DOUBLE,
    CASE WHEN sellable_days > 0 THEN coalesce(items, 0)::DOUBLE / sellable_days * lost_days END,
    CASE WHEN sellable_days > 0 THEN coalesce(value, 0)::DOUBLE / sellable_days * lost_days END
FROM counts LEFT JOIN sold USING (sku) WHERE listed_days > sellable_days
