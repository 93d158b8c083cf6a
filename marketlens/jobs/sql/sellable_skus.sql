-- SKUs with a visible, purchasable, in-stock listing.
SELECT DISTINCT sku FROM sku_catalog WHERE is_visible = 1 AND is_purchasable = 1 AND stock_available > 0
