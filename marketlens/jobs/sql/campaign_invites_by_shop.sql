-- Shops whose positively scored SKUs have no campaign entry yet.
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
),
entries AS (
    SELECT DISTINCT sku, child_campaign_name,
        CAST(CAST(campaign_promotion_price AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS campaign_price
    FROM campaign_skus WHERE master_campaign_id = 10215 AND campaign_sku_status = 2
),
scored_rows AS (
    SELECT COALESCE(e.child_campaign_name, 'NOT IN BOWL') AS child_campaign_name,
        COALESCE(CAST(e.campaign_price AS VARCHAR), 'NOT IN BOWL') AS campaign_price,
        s.category1, s.category2, s.category3, s.category4, s.sku, s.product_id, s.product_name, s.business_type,
        s.orders, s.items_sold, s.nmv, s.gmv, s.cart, s.coupon, COALESCE(s.pageview, 0) AS pageview,
        COALESCE(s.cr, 0) AS cr,
        COALESCE(CAST(s.nmv AS DOUBLE) / NULLIF(CAST(s.items_sold AS DOUBLE), 0), 0) AS aiv,
        COALESCE(CAST(s.nmv AS DOUBLE) / NULLIF(CAST(s.orders AS DOUBLE), 0), 0) AS aov,
        COALESCE(CAST(s.nmv AS DOUBLE) / NULLIF(CAST(s.gmv AS DOUBLE), 0), 0) AS g2n
    FROM sales s LEFT JOIN entries e ON s.sku = e.sku
    WHERE s.category1 IS NULL OR s.category1 NOT IN ('Groceries', 'Digital Goods', 'Stationery & Craft', 'Motors')
),
m AS (
    SELECT AVG(CAST(orders AS DOUBLE)) AS orders_mean, STDDEV_SAMP(CAST(orders AS DOUBLE)) AS orders_std,
        AVG(CAST(items_sold AS DOUBLE)) AS items_sold_mean, STDDEV_SAMP(CAST(items_sold AS DOUBLE)) AS items_sold_std,
        AVG(CAST(nmv AS DOUBLE)) AS nmv_mean, STDDEV_SAMP(CAST(nmv AS DOUBLE)) AS nmv_std,
        AVG(CAST(gmv AS DOUBLE)) AS gmv_mean, STDDEV_SAMP(CAST(gmv AS DOUBLE)) AS gmv_std,
        AVG(CAST(cart AS DOUBLE)) AS cart_mean, STDDEV_SAMP(CAST(cart AS DOUBLE)) AS cart_std,
        AVG(CAST(coupon AS DOUBLE)) AS coupon_mean, STDDEV_SAMP(CAST(coupon AS DOUBLE)) AS coupon_std,
        AVG(CAST(pageview AS DOUBLE)) AS pageview_mean, STDDEV_SAMP(CAST(pageview AS DOUBLE)) AS pageview_std,
        AVG(CAST(cr AS DOUBLE)) AS cr_mean, STDDEV_SAMP(CAST(cr AS DOUBLE)) AS cr_std,
        AVG(CAST(aiv AS DOUBLE)) AS aiv_mean, STDDEV_SAMP(CAST(aiv AS DOUBLE)) AS aiv_std,
        AVG(CAST(aov AS DOUBLE)) AS aov_mean, STDDEV_SAMP(CAST(aov AS DOUBLE)) AS aov_std,
        AVG(CAST(g2n AS DOUBLE)) AS g2n_mean, STDDEV_SAMP(CAST(g2n AS DOUBLE)) AS g2n_std,
        COUNT(*) AS rows
    FROM scored_rows
),
ranked AS (
SELECT r.*,
    CASE WHEN m.orders_std IS NULL OR m.orders_std = 0 THEN 0.0 ELSE (CAST(r.orders AS DOUBLE) - m.orders_mean) / m.orders_std * 0.25 END AS orders_score,
    CASE WHEN m.items_sold_std IS NULL OR m.items_sold_std = 0 THEN 0.0 ELSE (CAST(r.items_sold AS DOUBLE) - m.items_sold_mean) / m.items_sold_std * 0.15 END AS items_sold_score,
    CASE WHEN m.nmv_std IS NULL OR m.nmv_std = 0 THEN 0.0 ELSE (CAST(r.nmv AS DOUBLE) - m.nmv_mean) / m.nmv_std * 0.25 END AS nmv_score,
    CASE WHEN m.gmv_std IS NULL OR m.gmv_std = 0 THEN 0.0 ELSE (CAST(r.gmv AS DOUBLE) - m.gmv_mean) / m.gmv_std * 0.05 END AS gmv_score,
    CASE WHEN m.cart_std IS NULL OR m.cart_std = 0 THEN 0.0 ELSE (CAST(r.cart AS DOUBLE) - m.cart_mean) / m.cart_std * 0.05 END AS cart_score,
    CASE WHEN m.coupon_std IS NULL OR m.coupon_std = 0 THEN 0.0 ELSE (CAST(r.coupon AS DOUBLE) - m.coupon_mean) / m.coupon_std * 0.05 END AS coupon_score,
    CASE WHEN m.pageview_std IS NULL OR m.pageview_std = 0 THEN 0.0 ELSE (CAST(r.pageview AS DOUBLE) - m.pageview_mean) / m.pageview_std * 0.05 END AS pageview_score,
    CASE WHEN m.cr_std IS NULL OR m.cr_std = 0 THEN 0.0 ELSE (CAST(r.cr AS DOUBLE) - m.cr_mean) / m.cr_std * 0.05 END AS cr_score,
    CASE WHEN m.aiv_std IS NULL OR m.aiv_std = 0 THEN 0.0 ELSE (CAST(r.aiv AS DOUBLE) - m.aiv_mean) / m.aiv_std * 0.02 END AS aiv_score,
    CASE WHEN m.aov_std IS NULL OR m.aov_std = 0 THEN 0.0 ELSE (CAST(r.aov AS DOUBLE) - m.aov_mean) / m.aov_std * 0.03 END AS aov_score,
    CASE WHEN m.g2n_std IS NULL OR m.g2n_std = 0 THEN 0.0 ELSE (CAST(r.g2n AS DOUBLE) - m.g2n_mean) / m.g2n_std * 0.05 END AS g2n_score,
    CASE WHEN m.orders_std IS NULL OR m.orders_std = 0 THEN 0.0 ELSE (CAST(r.orders AS DOUBLE) - m.orders_mean) / m.orders_std * 0.25 END
    + CASE WHEN m.items_sold_std IS NULL OR m.items_sold_std = 0 THEN 0.0 ELSE (CAST(r.items_sold AS DOUBLE) - m.items_sold_mean) / m.items_sold_std * 0.15 END
    + CASE WHEN m.nmv_std IS NULL OR m.nmv_std = 0 THEN 0.0 ELSE (CAST(r.nmv AS DOUBLE) - m.nmv_mean) / m.nmv_std * 0.25 END
    + CASE WHEN m.gmv_std IS NULL OR m.gmv_std = 0 THEN 0.0 ELSE (CAST(r.gmv AS DOUBLE) - m.gmv_mean) / m.gmv_std * 0.05 END
    + CASE WHEN m.cart_std IS NULL OR m.cart_std = 0 THEN 0.0 ELSE (CAST(r.cart AS DOUBLE) - m.cart_mean) / m.cart_std * 0.05 END
    + CASE WHEN m.coupon_std IS NULL OR m.coupon_std = 0 THEN 0.0 ELSE (CAST(r.coupon AS DOUBLE) - m.coupon_mean) / m.coupon_std * 0.05 END
    + CASE WHEN m.pageview_std IS NULL OR m.pageview_std = 0 THEN 0.0 ELSE (CAST(r.pageview AS DOUBLE) - m.pageview_mean) / m.pageview_std * 0.05 END
    + CASE WHEN m.cr_std IS NULL OR m.cr_std = 0 THEN 0.0 ELSE (CAST(r.cr AS DOUBLE) - m.cr_mean) / m.cr_std * 0.05 END
    + CASE WHEN m.aiv_std IS NULL OR m.aiv_std = 0 THEN 0.0 ELSE (CAST(r.aiv AS DOUBLE) - m.aiv_mean) / m.aiv_std * 0.02 END
    + CASE WHEN m.aov_std IS NULL OR m.aov_std = 0 THEN 0.0 ELSE (CAST(r.aov AS DOUBLE) - m.aov_mean) / m.aov_std * 0.03 END
    + CASE WHEN m.g2n_std IS NULL OR m.g2n_std = 0 THEN 0.0 ELSE (CAST(r.g2n AS DOUBLE) - m.g2n_mean) / m.g2n_std * 0.05 END AS score
FROM scored_rows r CROSS JOIN m
),
candidates AS (
    SELECT sku, SUM(nmv) AS nmv, MAX(score) AS score
    FROM ranked WHERE child_campaign_name = 'NOT IN BOWL' AND score > 0
    GROUP BY sku
),
shops AS (SELECT DISTINCT sku, shop_account_name FROM sku_catalog)
SELECT s.shop_account_name, COUNT(*) AS skus, CAST(SUM(c.nmv) AS DECIMAL(38,2)) AS nmv, MAX(c.score) AS best_score
FROM candidates c LEFT JOIN shops s ON c.sku = s.sku
GROUP BY s.shop_account_name
