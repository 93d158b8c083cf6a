-- Each top category's monthly gmv share and change from the month before.
WITH t AS (
    SELECT * FROM order_lines
    WHERE ds = '20250831'
      AND fulfillment_create_date >= TIMESTAMPTZ '2025-05-04 00:00:00+00'
      AND fulfillment_create_date < TIMESTAMPTZ '2025-09-01 00:00:00+00'
      AND payment_method IS NOT NULL AND category1 IS NOT NULL AND category1 NOT LIKE '%Test%'
      AND is_fulfilled = 1
), cats AS (SELECT DISTINCT category1 FROM t),
months(m, label) AS (VALUES ('05', 'May'), ('06', 'Jun'), ('07', 'Jul'), ('08', 'Aug')),
cm AS (
    SELECT category1, strftime((fulfillment_create_date AT TIME ZONE 'UTC'), '%m') AS m,
        SUM(gmv * exchange_rate_current) AS gmv
    FROM t GROUP BY ALL
), grid AS (
    SELECT c.category1, mo.m, mo.label, COALESCE(cm.gmv, 0) AS gmv
    FROM cats c CROSS JOIN months mo LEFT JOIN cm ON cm.category1 = c.category1 AND cm.m = mo.m
), shares AS (
    SELECT *, CAST(gmv AS DOUBLE) / NULLIF(CAST(SUM(gmv) OVER (PARTITION BY m) AS DOUBLE), 0) AS share FROM grid
)
SELECT category1, label AS month, CAST(gmv AS DOUBLE) AS gmv, share,
    share - LAG(share) OVER (PARTITION BY category1 ORDER BY m) AS change
FROM shares
