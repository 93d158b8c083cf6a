-- Every category path with every window month, zero where it had no sales.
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
paths AS (SELECT DISTINCT category1, category2, category3 FROM cms),
months(month, label) AS (VALUES ('05', 'May'), ('06', 'Jun'), ('07', 'Jul'), ('08', 'Aug'))
SELECT p.category1, p.category2, p.category3, mo.label AS month,
    CAST(COALESCE(c.gmv, 0) AS DOUBLE) AS gmv, CAST(COALESCE(c.nmv, 0) AS DOUBLE) AS nmv,
    CAST(COALESCE(c.net_items, 0) AS BIGINT) AS net_items, CAST(COALESCE(c.orders, 0) AS DOUBLE) AS orders
FROM paths p CROSS JOIN months mo
LEFT JOIN cms c ON c.category1 IS NOT DISTINCT FROM p.category1 AND c.category2 IS NOT DISTINCT FROM p.category2
    AND c.category3 IS NOT DISTINCT FROM p.category3 AND c.month = mo.month
