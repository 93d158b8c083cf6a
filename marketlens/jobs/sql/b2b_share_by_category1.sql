-- Share of business-buyer gmv per top category over the target window.
SELECT category1, CAST(SUM(gmv * exchange_rate_current) AS DOUBLE) AS gmv,
    CAST(COALESCE(SUM(gmv * exchange_rate_current) FILTER (WHERE b2b = 1), 0) AS DOUBLE) AS b2b_gmv,
    CAST(COALESCE(SUM(gmv * exchange_rate_current) FILTER (WHERE b2b = 1), 0) AS DOUBLE)
        / NULLIF(CAST(SUM(gmv * exchange_rate_current) AS DOUBLE), 0) AS share
FROM order_lines
WHERE ds = '20250831' AND is_fulfilled = 1
  AND fulfillment_create_date >= TIMESTAMPTZ '2025-05-04 00:00:00+00'
  AND fulfillment_create_date < TIMESTAMPTZ '2025-09-01 00:00:00+00'
GROUP BY category1
