-- Per voucher code and order month: uses, distinct orders, cost and referral flag.
SELECT voucher_code, strftime((order_create_date AT TIME ZONE 'UTC'), '%Y-%m') AS month, COUNT(*) AS lines,
    COUNT(DISTINCT sales_order_id) AS distinct_orders, CAST(SUM(voucher_discount_amount * exchange_rate_current) AS DOUBLE) AS voucher_cost,
    starts_with(voucher_code, 'REF') AS referral
FROM order_lines WHERE ds = '20250831' AND voucher_code IS NOT NULL
GROUP BY ALL
