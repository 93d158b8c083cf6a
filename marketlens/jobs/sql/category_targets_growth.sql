-- Sums per category depth and month of this year and the last, and the change between them.
WITH lines AS (
    SELECT 2025 AS year, category1, category2, category3, fulfillment_create_date, gmv, nmv, exchange_rate_current, net_item, net_order,
        is_fulfilled, payment_method
    FROM order_lines
    WHERE ds = '20250831' AND fulfillment_create_date >= '2025-05-04 00:00:00+00' AND fulfillment_create_date < '2025-09-01 00:00:00+00'
    UNION ALL
    SELECT 2024, category1, category2, category3, fulfillment_create_date, gmv, nmv, exchange_rate_current, net_item, net_order,
        is_fulfilled, payment_method
    FROM order_lines_archive
    WHERE fulfillment_create_date >= '2024-05-04 00:00:00+00' AND fulfillment_create_date < '2024-09-01 00:00:00+00'
),
kept AS (
    SELECT year, category1, category2, category3, strftime(fulfillment_create_date, '%m') AS month, gmv * exchange_rate_current AS gmv,
        nmv * exchange_rate_current AS nmv, net_item AS net_items, net_order AS orders
    FROM lines WHERE is_fulfilled = 1 AND payment_method IS NOT NULL AND category1 IS NOT NULL AND category1 NOT LIKE '%Test%'
)
SELECT 3 - grouping(category2) - grouping(category3) AS depth, category1, category2, category3,
    coalesce(sum(gmv) FILTER (year = 2025 AND month = '05'), 0)::DOUBLE,
    coalesce(sum(gmv) FILTER (year = 2025 AND month = '06'), 0)::DOUBLE,
    coalesce(sum(gmv) FILTER (year = 2025 AND month = '07'), 0)::DOUBLE,
    coalesce(sum(gmv) FILTER (year = 2025 AND month = '08'), 0)::DOUBLE,
    coalesce(sum(nmv) FILTER (year = 2025 AND month = '05'), 0)::DOUBLE,
    coalesce(sum(nmv) FILTER (year = 2025 AND month = '06'), 0)::DOUBLE,
    coalesce(sum(nmv) FILTER (year = 2025 AND month = '07'), 0)::DOUBLE,
    coalesce(sum(nmv) FILTER (year = 2025 AND month = '08'), 0)::DOUBLE,
    coalesce(sum(net_items) FILTER (year = 2025 AND month = '05'), 0)::BIGINT,
    coalesce(sum(net_items) FILTER (year = 2025 AND month = '06'), 0)::BIGINT,
    coalesce(sum(net_items) FILTER (year = 2025 AND month = '07'), 0)::BIGINT,
    coalesce(sum(net_items) FILTER (year = 2025 AND month = '08'), 0)::BIGINT,
    coalesce(sum(orders) FILTER (year = 2025 AND month = '05'), 0)::DOUBLE,
    coalesce(sum(orders) FILTER (year = 2025 AND month = '06'), 0)::DOUBLE,
    coalesce(sum(orders) FILTER (year = 2025 AND month = '07'), 0)::DOUBLE,
    coalesce(sum(orders) FILTER (year = 2025 AND month = '08'), 0)::DOUBLE,
    coalesce(sum(gmv) FILTER (year = 2025), 0)::DOUBLE,
    coalesce(sum(nmv) FILTER (year = 2025), 0)::DOUBLE,
    coalesce(sum(net_items) FILTER (year = 2025), 0)::BIGINT,
    coalesce(sum(orders) FILTER (year = 2025), 0)::DOUBLE,
    coalesce(sum(gmv) FILTER (year = 2025 AND month = '05'), 0)::DOUBLE / nullif(coalesce(sum(gmv) FILTER (year = 2024 AND month = '05'), 0), 0)::DOUBLE - 1,
    coalesce(sum(gmv) FILTER (year = 2025 AND month = '06'), 0)::DOUBLE / nullif(coalesce(sum(gmv) FILTER (year = 2024 AND month = '06'), 0), 0)::DOUBLE - 1,
    coalesce(sum(gmv) FILTER (year = 2025 AND month = '07'), 0)::DOUBLE / nullif(coalesce(sum(gmv) FILTER (year = 2024 AND month = '07'), 0), 0)::DOUBLE - 1,
    coalesce(sum(gmv) FILTER (year = 2025 AND month = '08'), 0)::DOUBLE / nullif(coalesce(sum(gmv) FILTER (year = 2024 AND month = '08'), 0), 0)::DOUBLE - 1,
    coalesce(sum(nmv) FILTER (year = 2025 AND month = '05'), 0)::DOUBLE / nullif(coalesce(sum(nmv) FILTER (year = 2024 AND month = '05'), 0), 0)::DOUBLE - 1,
    coalesce(sum(nmv) FILTER (year = 2025 AND month = '06'), 0)::DOUBLE / nullif(coalesce(sum(nmv) FILTER (year = 2024 AND month = '06'), 0), 0)::DOUBLE - 1,
    coalesce(sum(nmv) FILTER (year = 2025 AND month = '07'), 0)::DOUBLE / nullif(coalesce(sum(nmv) FILTER (year = 2024 AND month = '07'), 0), 0)::DOUBLE - 1,
    coalesce(sum(nmv) FILTER (year = 2025 AND month = '08'), 0)::DOUBLE / nullif(coalesce(sum(nmv) FILTER (year = 2024 AND month = '08'), 0), 0)::DOUBLE - 1,
    coalesce(sum(net_items) FILTER (year = 2025 AND month = '05'), 0)::DOUBLE / nullif(coalesce(sum(net_items) FILTER (year = 2024 AND month = '05'), 0), 0)::DOUBLE - 1,
    coalesce(sum(net_items) FILTER (year = 2025 AND month = '06'), 0)::DOUBLE / nullif(coalesce(sum(net_items) FILTER (year = 2024 AND month = '06'), 0), 0)::DOUBLE - 1,
    coalesce(sum(net_items) FILTER (year = 2025 AND month = '07'), 0)::DOUBLE / nullif(coalesce(sum(net_items) FILTER (year = 2024 AND month = '07'), 0), 0)::DOUBLE - 1,
    coalesce(sum(net_items) FILTER (year = 2025 AND month = '08'), 0)::DOUBLE / nullif(coalesce(sum(net_items) FILTER (year = 2024 AND month = '08'), 0), 0)::DOUBLE - 1,
    coalesce(sum(orders) FILTER (year = 2025 AND month = '05'), 0)::DOUBLE / nullif(coalesce(sum(orders) FILTER (year = 2024 AND month = '05'), 0), 0)::DOUBLE - 1,
    coalesce(sum(orders) FILTER (year = 2025 AND month = '06'), 0)::DOUBLE / nullif(coalesce(sum(orders) FILTER (year = 2024 AND month = '06'), 0), 0)::DOUBLE - 1,
    coalesce(sum(orders) FILTER (year = 2025 AND month = '07'), 0)::DOUBLE / nullif(coalesce(sum(orders) FILTER (year = 2024 AND month = '07'), 0), 0)::DOUBLE - 1,
    coalesce(sum(orders) FILTER (year = 2025 AND month = '08'), 0)::DOUBLE / nullif(coalesce(sum(orders) FILTER (year = 2024 AND month = '08'), 0), 0)::DOUBLE - 1,
    coalesce(sum(gmv) FILTER (year = 2025), 0)::DOUBLE / nullif(coalesce(sum(gmv) FILTER (year = 2024), 0), 0)::DOUBLE - 1,
    coalesce(sum(nmv) FILTER (year = 2025), 0)::DOUBLE / nullif(coalesce(sum(nmv) FILTER (year = 2024), 0), 0)::DOUBLE - 1,
    coalesce(sum(net_items) FILTER (year = 2025), 0)::DOUBLE / nullif(coalesce(sum(net_items) FILTER (year = 2024), 0), 0)::DOUBLE - 1,
    coalesce(sum(orders) FILTER (year = 2025), 0)::DOUBLE / nullif(coalesce(sum(orders) FILTER (year = 2024), 0), 0)::DOUBLE - 1
FROM kept
GROUP BY GROUPING SETS ((category1), (category1, category2), (category1, category2, category3))
