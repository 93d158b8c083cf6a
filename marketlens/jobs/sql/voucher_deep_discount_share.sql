-- Per voucher code, the share of consumer lines paid under 40% of unit price.
SELECT voucher_code, COUNT(*) AS lines,
    COUNT(*) FILTER (WHERE unit_price > 0 AND paid_price < 0.4 * unit_price) AS deep,
    CAST(COUNT(*) FILTER (WHERE unit_price > 0 AND paid_price < 0.4 * unit_price) AS DOUBLE) / COUNT(*) AS share
FROM order_lines
WHERE ds = '20250831' AND b2b = 0 AND voucher_code IS NOT NULL
GROUP BY voucher_code
