-- Distinct approved entries of master campaign 10215, price in major units.
SELECT DISTINCT sku, child_campaign_id, child_campaign_name,
    CAST(CAST(campaign_promotion_price AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS campaign_price
FROM campaign_skus
WHERE master_campaign_id = 10215 AND campaign_sku_status = 2
