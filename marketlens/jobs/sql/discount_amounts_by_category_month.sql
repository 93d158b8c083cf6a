-- The seven promotion and discount amounts per top category and month, converted.
SELECT category1, strftime((fulfillment_create_date AT TIME ZONE 'UTC'), '%Y-%m') AS month,
    CAST(SUM(promotion_amount * exchange_rate_current) AS DOUBLE) AS promotion_amount,
    CAST(SUM(voucher_discount_amount * exchange_rate_current) AS DOUBLE) AS voucher_discount_amount,
    CAST(SUM(discount_amount_by_platform * exchange_rate_current) AS DOUBLE) AS discount_amount_by_platform,
    CAST(SUM(collectible_discount_amount_seller * exchange_rate_current) AS DOUBLE) AS collectible_discount_amount_seller,
    CAST(SUM(collectible_discount_amount_platform * exchange_rate_current) AS DOUBLE) AS collectible_discount_amount_platform,
    CAST(SUM(cart_rule_discount_amount * exchange_rate_current) AS DOUBLE) AS cart_rule_discount_amount,
    CAST(SUM(bundle_discount_amount * exchange_rate_current) AS DOUBLE) AS bundle_discount_amount
FROM order_lines WHERE ds = '20250831' AND is_fulfilled = 1 AND fulfillment_create_date IS NOT NULL
GROUP BY ALL
