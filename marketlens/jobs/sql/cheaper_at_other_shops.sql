-- Offers of the last 30 days that another shop undercuts under the same product name.
WITH offers AS (
    SELECT trim(regexp_replace(lower(product_name), '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' ') AS item,
        shop_account_name, sku, min(unit_price) AS price
    FROM order_lines
    WHERE ds = '20250831' AND b2b = 0 AND unit_price > 0 AND product_name IS NOT NULL AND shop_account_name IS NOT NULL
        AND order_create_date >= '2025-08-02 00:00:00+00' AND order_create_date < '2025-09-01 00:00:00+00'
    GROUP BY ALL
),
shops AS (SELECT item, shop_account_name AS other, min(price) AS other_price FROM offers GROUP BY ALL)
SELECT item, shop_account_name, sku, price, min(other_price), count(*)
FROM offers JOIN shops USING (item)
WHERE item <> '' AND other <> shop_account_name AND other_price < price
GROUP BY ALL
