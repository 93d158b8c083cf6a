-- Monthly share of order value by payment method.
WITH m AS (
    SELECT payment_method, strftime((fulfillment_create_date AT TIME ZONE 'UTC'), '%Y-%m') AS month, SUM(nmv * exchange_rate_current) AS nmv
    FROM order_lines WHERE ds = '20250831' AND is_fulfilled = 1 AND fulfillment_create_date IS NOT NULL
    GROUP BY ALL
)
SELECT payment_method, month, CAST(nmv AS DOUBLE) AS nmv,
    CAST(nmv AS DOUBLE) / NULLIF(CAST(SUM(nmv) OVER (PARTITION BY month) AS DOUBLE), 0) AS share
FROM m
