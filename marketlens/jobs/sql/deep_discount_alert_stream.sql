-- Distinct alert rows of every order day in the intraday load.
SELECT DISTINCT CAST((order_create_date AT TIME ZONE 'UTC') AS DATE) AS order_day,
    sku, product_name, category1, category2, category3, promotion_amount, unit_price, paid_price,
    list_price, voucher_discount_amount, discount_amount_by_platform, collectible_discount_amount_seller,
    collectible_discount_amount_platform, cart_rule_discount_amount, sales_order_id, bundle_discount_amount,
    shop_account_name, is_fulfilled, voucher_code
FROM order_lines_hourly
WHERE unit_price <> 0
  AND CASE WHEN unit_price > 0 THEN paid_price < 0.4 * unit_price ELSE paid_price > 0.4 * unit_price END
  AND category3 NOT IN ('Seller Packaging Material')
  AND voucher_code NOT LIKE 'REF%'
  AND b2b = 0
