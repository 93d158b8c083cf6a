-- SKUs approved in two or more child campaigns of master campaign 10215.
SELECT sku, COUNT(DISTINCT child_campaign_id) AS children, list_sort(list(DISTINCT child_campaign_name)) AS names
FROM campaign_skus WHERE master_campaign_id = 10215 AND campaign_sku_status = 2
GROUP BY sku HAVING COUNT(DISTINCT child_campaign_id) >= 2
