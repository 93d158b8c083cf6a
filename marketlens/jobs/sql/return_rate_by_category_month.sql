-- Share of fulfilled lines with no items left after returns.
SELECT category1, strftime((fulfillment_create_date AT TIME ZONE 'UTC'), '%Y-%m') AS month, COUNT(*) AS lines,
    COUNT(*) FILTER (WHERE net_item = 0) AS returned,
    CAST(COUNT(*) FILTER (WHERE net_item = 0) AS DOUBLE) / COUNT(*) AS rate
FROM order_lines WHERE ds = '20250831' AND is_fulfilled = 1 AND fulfillment_create_date IS NOT NULL
GROUP BY ALL
