-- Lines whose fulfilment or net values changed between the snapshots of 30 and 31 August.
WITH b AS (SELECT DISTINCT * FROM order_lines WHERE ds = '20250830'),
a AS (SELECT DISTINCT * FROM order_lines WHERE ds = '20250831')
SELECT a.order_item_id, b.is_fulfilled AS is_fulfilled_before, a.is_fulfilled AS is_fulfilled_after,
    a.fulfillment_create_date AS fulfillment_create_date_after, b.nmv AS nmv_before, a.nmv AS nmv_after
FROM b JOIN a ON a.order_item_id = b.order_item_id
WHERE a.is_fulfilled IS DISTINCT FROM b.is_fulfilled
   OR a.fulfillment_create_date IS DISTINCT FROM b.fulfillment_create_date
   OR a.net_order IS DISTINCT FROM b.net_order OR a.net_item IS DISTINCT FROM b.net_item
   OR a.nmv IS DISTINCT FROM b.nmv OR a.gmv IS DISTINCT FROM b.gmv
