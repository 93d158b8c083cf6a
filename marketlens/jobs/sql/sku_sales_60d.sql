-- SKU-level sales of the ranking window for sellable SKUs with traffic.
WITH
lines AS (
    SELECT * FROM order_lines
    WHERE ds = '20250831' AND fulfillment_create_date >= TIMESTAMPTZ '2025-07-03 00:00:00+00'
      AND is_fulfilled = 1 AND b2b = 0
),
views AS (SELECT sku, SUM(ipv) AS pageview FROM sku_traffic WHERE ds >= '20250825' GROUP BY sku),
sellable AS (
    SELECT DISTINCT sku FROM sku_catalog WHERE is_visible = 1 AND is_purchasable = 1 AND stock_available > 0
),
sales AS (
    SELECT l.category1, l.category2, l.category3, l.category4, l.sku, l.product_id, l.product_name, l.business_type,
        CAST(ROUND(SUM(l.net_order), 0) AS DECIMAL(38,0)) AS orders,
        CAST(SUM(l.net_item) AS BIGINT) AS items_sold,
        CAST(ROUND(SUM(l.nmv * l.exchange_rate_current), 2) AS DECIMAL(38,2)) AS nmv,
        CAST(ROUND(SUM(l.gmv * l.exchange_rate_current), 2) AS DECIMAL(38,2)) AS gmv,
        CAST(ROUND(SUM(l.cart_rule_discount_amount * l.exchange_rate_current), 2) AS DECIMAL(38,2)) AS cart,
        CAST(ROUND(SUM(l.voucher_discount_amount * l.exchange_rate_current), 2) AS DECIMAL(38,2)) AS coupon,
        CAST(v.pageview AS BIGINT) AS pageview,
        CAST(SUM(l.net_item) AS DOUBLE) / NULLIF(CAST(v.pageview AS DOUBLE), 0) AS cr
    FROM lines l
    JOIN views v ON l.sku = v.sku
    WHERE l.sku IN (SELECT sku FROM sellable)
    GROUP BY l.category1, l.category2, l.category3, l.category4, l.sku, l.product_id, l.product_name,
        l.business_type, v.pageview
    HAVING SUM(l.net_item) > 1 AND ROUND(SUM(l.net_order), 0) > 1
)
SELECT * FROM sales
