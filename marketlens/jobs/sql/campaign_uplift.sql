-- Sales of approved SKUs in the 14 days before and after their entry, against SKUs in no campaign.
WITH entries AS (
    SELECT child_campaign_id, sku, min(created_at)::DATE AS entered FROM campaign_skus
    WHERE master_campaign_id = 10215 AND campaign_sku_status = 2 AND created_at IS NOT NULL
    GROUP BY ALL HAVING entered BETWEEN date '2025-03-15' AND date '2025-08-18'
),
sold AS (
    SELECT sku, order_create_date::DATE AS day, coalesce(sum(net_item), 0) AS items
    FROM (SELECT DISTINCT ON (order_item_id) * FROM order_lines WHERE ds = '20250831' AND b2b = 0) GROUP BY ALL
),
market AS (SELECT day, sum(items) AS items FROM sold WHERE sku NOT IN (SELECT sku FROM campaign_skus) GROUP BY day),
figures AS (
    SELECT *,
        (SELECT coalesce(sum(items), 0) FROM sold WHERE sold.sku = e.sku AND day BETWEEN entered - 14 AND entered - 1) AS before,
        (SELECT coalesce(sum(items), 0) FROM sold WHERE sold.sku = e.sku AND day BETWEEN entered AND entered + 13) AS after,
        (SELECT coalesce(sum(items), 0) FROM market WHERE day BETWEEN entered - 14 AND entered - 1) AS market_before,
        (SELECT coalesce(sum(items), 0) FROM market WHERE day BETWEEN entered AND entered + 13) AS market_after
    FROM entries AS e
)
SELECT child_campaign_id, count(*), sum(before)::BIGINT, sum(after)::BIGINT,
    sum(before::DOUBLE * market_after / market_before) AS expected,
    CASE WHEN expected <> 0 THEN sum(after) / expected - 1 END
FROM figures WHERE market_before <> 0 GROUP BY child_campaign_id
