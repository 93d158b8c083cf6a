-- Consumer lines ordered on the run day paid under 40% of unit price.
SELECT DISTINCT
    sku, product_name, category1, category2, category3, promotion_amount, unit_price, paid_price,
    list_price, voucher_discount_amount, discount_amount_by_platform, collectible_discount_amount_seller,
    collectible_discount_amount_platform, cart_rule_discount_amount, sales_order_id, bundle_discount_amount,
    shop_account_name, is_fulfilled, voucher_code
FROM order_lines_hourly
WHERE order_create_date >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
  AND order_create_date < TIMESTAMPTZ '2025-09-02 00:00:00+00'
  AND unit_price <> 0
  AND CASE WHEN unit_price > 0 THEN paid_price < 0.4 * unit_price ELSE paid_price > 0.4 * unit_price END
  AND category3 NOT IN ('Seller Packaging Material')
  AND voucher_code NOT LIKE 'REF%'
  AND b2b = 0
