-- Fulfilment, delay and returns per shop over 120 order days; percentiles are values that occur.
WITH lines AS (
    SELECT DISTINCT ON (order_item_id) *, CASE WHEN is_fulfilled = 1 THEN (epoch_us(fulfillment_create_date) - epoch_us(order_create_date)) / 3.6e9 END AS hours
    FROM order_lines
    WHERE ds = '20250831' AND order_create_date >= '2025-05-04 00:00:00+00' AND order_create_date < '2025-09-01 00:00:00+00'
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY shop_account_name ORDER BY hours NULLS LAST) AS place,
        count(hours) OVER (PARTITION BY shop_account_name) AS n
    FROM lines
)
SELECT shop_account_name, count(*), count(*) FILTER (is_fulfilled = 1) / count(*)::DOUBLE,
    count(*) FILTER (is_fulfilled = 1 AND net_item = 0) / nullif(count(*) FILTER (is_fulfilled = 1), 0)::DOUBLE,
    min(hours) FILTER (place * 100 >= n * 50), min(hours) FILTER (place * 100 >= n * 90)
FROM placed GROUP BY shop_account_name
