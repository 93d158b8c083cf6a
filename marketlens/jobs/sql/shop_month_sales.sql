-- Monthly fulfilled sales per shop with distinct orders.
SELECT shop_account_name, strftime((fulfillment_create_date AT TIME ZONE 'UTC'), '%Y-%m') AS month, COUNT(DISTINCT sales_order_id) AS distinct_orders,
    CAST(SUM(net_item) AS BIGINT) AS items, CAST(SUM(nmv * exchange_rate_current) AS DOUBLE) AS nmv, CAST(SUM(gmv * exchange_rate_current) AS DOUBLE) AS gmv,
    CAST(COALESCE(SUM(nmv * exchange_rate_current) FILTER (WHERE b2b = 1), 0) AS DOUBLE) AS b2b_nmv
FROM order_lines WHERE ds = '20250831' AND is_fulfilled = 1 AND fulfillment_create_date IS NOT NULL
GROUP BY ALL
