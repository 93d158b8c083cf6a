-- Share of each shop's consumer lines over 120 order days meeting the alert conditions.
SELECT shop_account_name, COUNT(*) AS lines,
    COUNT(*) FILTER (WHERE unit_price <> 0 AND CASE WHEN unit_price > 0 THEN paid_price < 0.4 * unit_price ELSE paid_price > 0.4 * unit_price END AND category3 NOT IN ('Seller Packaging Material') AND voucher_code NOT LIKE 'REF%' AND b2b = 0) AS alert_lines,
    CAST(COUNT(*) FILTER (WHERE unit_price <> 0 AND CASE WHEN unit_price > 0 THEN paid_price < 0.4 * unit_price ELSE paid_price > 0.4 * unit_price END AND category3 NOT IN ('Seller Packaging Material') AND voucher_code NOT LIKE 'REF%' AND b2b = 0) AS DOUBLE) / COUNT(*) AS rate
FROM order_lines
WHERE ds = '20250831' AND b2b = 0
  AND order_create_date >= TIMESTAMPTZ '2025-05-04 00:00:00+00' AND order_create_date < TIMESTAMPTZ '2025-09-01 00:00:00+00'
GROUP BY shop_account_name
