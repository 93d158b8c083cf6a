-- August items ordered against page views per SKU and day.
WITH v AS (
    SELECT sku, strptime(ds, '%Y%m%d')::DATE AS day, SUM(ipv) AS views
    FROM sku_traffic WHERE ds BETWEEN '20250801' AND '20250831' GROUP BY ALL
), i AS (
    SELECT sku, CAST((order_create_date AT TIME ZONE 'UTC') AS DATE) AS day, SUM(net_item) AS items
    FROM order_lines
    WHERE ds = '20250831' AND order_create_date >= TIMESTAMPTZ '2025-08-01 00:00:00+00'
      AND order_create_date < TIMESTAMPTZ '2025-09-01 00:00:00+00'
    GROUP BY ALL
)
SELECT COALESCE(v.sku, i.sku) AS sku, COALESCE(v.day, i.day) AS day,
    CAST(COALESCE(v.views, 0) AS BIGINT) AS views, CAST(COALESCE(i.items, 0) AS BIGINT) AS items,
    CAST(COALESCE(i.items, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(v.views, 0) AS DOUBLE), 0) AS conversion
FROM v FULL OUTER JOIN i ON v.sku = i.sku AND v.day = i.day
