-- Runs of successive snapshot days on which a line is present and unchanged.
WITH days AS (SELECT ds, row_number() OVER (ORDER BY ds) AS n, max(ds) OVER () AS newest FROM (SELECT DISTINCT ds FROM order_lines)),
lines AS (SELECT DISTINCT * FROM order_lines),
placed AS (
    SELECT l.*, d.n, d.newest, d.n - row_number() OVER (PARTITION BY order_item_id, sales_order_id, sku, product_id, product_name, category1, category2, category3, category4, business_type, shop_account_name, payment_method, voucher_code, order_create_date, fulfillment_create_date, is_fulfilled, b2b, unit_price, paid_price, list_price, promotion_amount, voucher_discount_amount, discount_amount_by_platform, collectible_discount_amount_seller, collectible_discount_amount_platform, cart_rule_discount_amount, bundle_discount_amount, net_order, net_item, nmv, gmv, exchange_rate_current ORDER BY d.n) AS run
    FROM lines l JOIN days d USING (ds)
)
SELECT order_item_id, min(ds) AS valid_from, CASE WHEN max(ds) < any_value(newest) THEN max(ds) END AS valid_to,
    sales_order_id, sku, product_id, product_name, category1,
    category2, category3, category4, business_type, shop_account_name,
    payment_method, voucher_code, order_create_date, fulfillment_create_date, is_fulfilled,
    b2b, unit_price, paid_price, list_price, promotion_amount,
    voucher_discount_amount, discount_amount_by_platform, collectible_discount_amount_seller, collectible_discount_amount_platform, cart_rule_discount_amount,
    bundle_discount_amount, net_order, net_item, nmv, gmv,
    exchange_rate_current
FROM placed
GROUP BY order_item_id, run,
    sales_order_id, sku, product_id, product_name, category1,
    category2, category3, category4, business_type, shop_account_name,
    payment_method, voucher_code, order_create_date, fulfillment_create_date, is_fulfilled,
    b2b, unit_price, paid_price, list_price, promotion_amount,
    voucher_discount_amount, discount_amount_by_platform, collectible_discount_amount_seller, collectible_discount_amount_platform, cart_rule_discount_amount,
    bundle_discount_amount, net_order, net_item, nmv, gmv,
    exchange_rate_current
