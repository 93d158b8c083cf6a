-- Month sums at category depths 1, 2 and 3, depth marked.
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
)
SELECT 1 AS depth, category1, NULL::VARCHAR AS category2, NULL::VARCHAR AS category3, month,
    CAST(SUM(orders) AS DOUBLE) AS orders, CAST(SUM(net_items) AS BIGINT) AS net_items,
    CAST(SUM(nmv) AS DOUBLE) AS nmv, CAST(SUM(gmv) AS DOUBLE) AS gmv
FROM cms GROUP BY category1, month
UNION ALL
SELECT 2, category1, category2, NULL, month, CAST(SUM(orders) AS DOUBLE), CAST(SUM(net_items) AS BIGINT),
    CAST(SUM(nmv) AS DOUBLE), CAST(SUM(gmv) AS DOUBLE)
FROM cms GROUP BY category1, category2, month
UNION ALL
SELECT 3, category1, category2, category3, month, CAST(SUM(orders) AS DOUBLE), CAST(SUM(net_items) AS BIGINT),
    CAST(SUM(nmv) AS DOUBLE), CAST(SUM(gmv) AS DOUBLE)
FROM cms GROUP BY category1, category2, category3, month
