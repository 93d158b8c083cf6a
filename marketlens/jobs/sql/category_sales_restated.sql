-- Category sales per month, computed from each snapshot alone and compared with the snapshot before.
WITH days AS (SELECT ds, lag(ds) OVER (ORDER BY ds) AS before FROM (SELECT DISTINCT ds FROM order_lines_outlet)),
figures AS (
    SELECT ds, category1, category2, category3, strftime(fulfillment_create_date, '%Y-%m') AS month,
        coalesce(sum(net_order), 0) AS orders, coalesce(sum(net_item), 0) AS net_items,
        coalesce(sum(nmv * exchange_rate_current), 0) AS nmv, coalesce(sum(gmv * exchange_rate_current), 0) AS gmv
    FROM (SELECT DISTINCT * FROM order_lines_outlet)
    WHERE is_fulfilled = 1 AND payment_method IS NOT NULL AND fulfillment_create_date IS NOT NULL
        AND category1 IS NOT NULL AND category1 NOT LIKE '%Test%'
    GROUP BY ALL
),
both_days AS (
    SELECT ds, category1, category2, category3, month, orders, net_items, nmv, gmv, orders AS o, net_items AS i, nmv AS n, gmv AS g FROM figures
    UNION ALL
    SELECT d.ds, category1, category2, category3, month, 0, 0, 0, 0, -orders, -net_items, -nmv, -gmv
    FROM figures f JOIN days d ON d.before = f.ds
)
SELECT ds, category1, category2, category3, month, sum(orders), sum(net_items), sum(nmv), sum(gmv),
    CASE WHEN any_value(before) IS NOT NULL THEN sum(o) END, CASE WHEN any_value(before) IS NOT NULL THEN sum(i) END,
    CASE WHEN any_value(before) IS NOT NULL THEN sum(n) END, CASE WHEN any_value(before) IS NOT NULL THEN sum(g) END
FROM both_days JOIN days USING (ds)
GROUP BY ds, category1, category2, category3, month
