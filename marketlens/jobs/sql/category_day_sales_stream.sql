-- Fulfilled sales per top category and UTC fulfilment day of the latest snapshot.
SELECT category1, CAST((fulfillment_create_date AT TIME ZONE 'UTC') AS DATE) AS day,
    CAST(SUM(net_order) AS DOUBLE) AS orders, CAST(SUM(net_item) AS BIGINT) AS items,
    CAST(SUM(nmv * exchange_rate_current) AS DOUBLE) AS nmv, CAST(SUM(gmv * exchange_rate_current) AS DOUBLE) AS gmv
FROM order_lines
WHERE ds = '20250831' AND is_fulfilled = 1 AND fulfillment_create_date IS NOT NULL
GROUP BY ALL
