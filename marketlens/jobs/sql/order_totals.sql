-- One row per sales order over distinct snapshot rows.
SELECT sales_order_id, COUNT(*) AS lines, CAST(SUM(net_item) AS BIGINT) AS items,
    CAST(SUM(gmv) AS DECIMAL(38,5)) AS gmv, CAST(SUM(nmv) AS DECIMAL(38,5)) AS nmv,
    CAST(SUM(COALESCE(voucher_discount_amount, 0) + COALESCE(discount_amount_by_platform, 0) + COALESCE(collectible_discount_amount_seller, 0) + COALESCE(collectible_discount_amount_platform, 0) + COALESCE(cart_rule_discount_amount, 0) + COALESCE(bundle_discount_amount, 0)) AS DECIMAL(38,5)) AS discounts,
    MIN(order_create_date) AS ordered_at, MAX(b2b) AS b2b
FROM (SELECT DISTINCT * FROM order_lines WHERE ds = '20250831') t
GROUP BY sales_order_id
