-- Consumer lines of the run day offered under 40% of the SKU's median unit price of 30 days.
WITH usual AS (
    SELECT sku, median(unit_price::DOUBLE) AS usual_price
    FROM (SELECT DISTINCT ON (order_item_id) * FROM order_lines
        WHERE ds = '20250831' AND b2b = 0 AND unit_price > 0 AND order_create_date >= '2025-08-02 00:00:00+00' AND order_create_date < '2025-09-01 00:00:00+00')
    GROUP BY sku
)
SELECT DISTINCT ON (order_item_id) order_item_id, sales_order_id, sku, product_name, shop_account_name, order_create_date, unit_price,
    usual_price, unit_price::DOUBLE / usual_price
FROM order_lines_hourly JOIN usual USING (sku)
WHERE b2b = 0 AND order_create_date >= '2025-09-01 00:00:00+00' AND order_create_date < '2025-09-02 00:00:00+00' AND unit_price::DOUBLE / usual_price < 0.4
