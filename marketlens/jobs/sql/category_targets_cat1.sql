-- Target sheet at category depth 1.
WITH cms AS (
    SELECT category1, category2, category3, strftime((fulfillment_create_date AT TIME ZONE 'UTC'), '%m') AS month,
        SUM(net_order) AS orders, SUM(net_item) AS net_items,
        SUM(nmv * exchange_rate_current) AS nmv, SUM(gmv * exchange_rate_current) AS gmv
    FROM (SELECT * FROM order_lines
    WHERE ds = '20250831'
      AND fulfillment_create_date >= TIMESTAMPTZ '2025-05-04 00:00:00+00' AND fulfillment_create_date < TIMESTAMPTZ '2025-09-01 00:00:00+00'
      AND payment_method IS NOT NULL AND category1 IS NOT NULL AND category1 NOT LIKE '%Test%'
      AND is_fulfilled = 1) t
    GROUP BY ALL
),
cells AS (
    SELECT category1,
        COALESCE(SUM(gmv) FILTER (WHERE month = '05'), 0) AS gmv_may,
        COALESCE(SUM(gmv) FILTER (WHERE month = '06'), 0) AS gmv_jun,
        COALESCE(SUM(gmv) FILTER (WHERE month = '07'), 0) AS gmv_jul,
        COALESCE(SUM(gmv) FILTER (WHERE month = '08'), 0) AS gmv_aug,
        COALESCE(SUM(net_items) FILTER (WHERE month = '05'), 0) AS net_items_may,
        COALESCE(SUM(net_items) FILTER (WHERE month = '06'), 0) AS net_items_jun,
        COALESCE(SUM(net_items) FILTER (WHERE month = '07'), 0) AS net_items_jul,
        COALESCE(SUM(net_items) FILTER (WHERE month = '08'), 0) AS net_items_aug,
        COALESCE(SUM(nmv) FILTER (WHERE month = '05'), 0) AS nmv_may,
        COALESCE(SUM(nmv) FILTER (WHERE month = '06'), 0) AS nmv_jun,
        COALESCE(SUM(nmv) FILTER (WHERE month = '07'), 0) AS nmv_jul,
        COALESCE(SUM(nmv) FILTER (WHERE month = '08'), 0) AS nmv_aug,
        COALESCE(SUM(orders) FILTER (WHERE month = '05'), 0) AS orders_may,
        COALESCE(SUM(orders) FILTER (WHERE month = '06'), 0) AS orders_jun,
        COALESCE(SUM(orders) FILTER (WHERE month = '07'), 0) AS orders_jul,
        COALESCE(SUM(orders) FILTER (WHERE month = '08'), 0) AS orders_aug
    FROM cms GROUP BY category1
),
tot AS (SELECT category1, SUM(gmv) AS gmv,
        SUM(net_items) AS net_items,
        SUM(nmv) AS nmv,
        SUM(orders) AS orders FROM cms GROUP BY category1),
    sheet AS (SELECT p.*, t.gmv, t.net_items, t.nmv, t.orders FROM cells p JOIN tot t ON p.category1 IS NOT DISTINCT FROM t.category1),
g AS (SELECT SUM(gmv) AS gmv, SUM(nmv) AS nmv, SUM(net_items) AS net_items FROM sheet)
SELECT p.category1,
    CAST(p.gmv_may AS DOUBLE) AS gmv_may,
    CAST(p.gmv_jun AS DOUBLE) AS gmv_jun,
    CAST(p.gmv_jul AS DOUBLE) AS gmv_jul,
    CAST(p.gmv_aug AS DOUBLE) AS gmv_aug,
    CAST(p.net_items_may AS BIGINT) AS net_items_may,
    CAST(p.net_items_jun AS BIGINT) AS net_items_jun,
    CAST(p.net_items_jul AS BIGINT) AS net_items_jul,
    CAST(p.net_items_aug AS BIGINT) AS net_items_aug,
    CAST(p.nmv_may AS DOUBLE) AS nmv_may,
    CAST(p.nmv_jun AS DOUBLE) AS nmv_jun,
    CAST(p.nmv_jul AS DOUBLE) AS nmv_jul,
    CAST(p.nmv_aug AS DOUBLE) AS nmv_aug,
    CAST(p.orders_may AS DOUBLE) AS orders_may,
    CAST(p.orders_jun AS DOUBLE) AS orders_jun,
    CAST(p.orders_jul AS DOUBLE) AS orders_jul,
    CAST(p.orders_aug AS DOUBLE) AS orders_aug,
    CAST(p.gmv AS DOUBLE) AS gmv, CAST(p.net_items AS BIGINT) AS net_items, CAST(p.nmv AS DOUBLE) AS nmv,
    CAST(p.orders AS DOUBLE) AS orders,
    CAST(p.gmv AS DOUBLE) / NULLIF(CAST(g.gmv AS DOUBLE), 0) AS gmv_catmix,
    CAST(p.nmv AS DOUBLE) / NULLIF(CAST(g.nmv AS DOUBLE), 0) AS nmv_catmix,
    CAST(p.nmv AS DOUBLE) / NULLIF(CAST(p.gmv AS DOUBLE), 0) AS g2n,
    CAST(p.net_items AS DOUBLE) / NULLIF(CAST(g.net_items AS DOUBLE), 0) AS nis_catmix,
    CAST(p.nmv AS DOUBLE) / NULLIF(CAST(p.net_items AS DOUBLE), 0) AS aiv,
    CAST(p.nmv AS DOUBLE) / NULLIF(CAST(p.orders AS DOUBLE), 0) AS aov
FROM sheet p CROSS JOIN g
