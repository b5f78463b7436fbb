SELECT o.order_id, o.customer_id, o.qty_ordered, l.batch_id, concat_ws(',',
    if(s.order_id IS NULL, 'no_shipment', NULL),
    if(l.order_id IS NULL, 'no_link', NULL),
    if(o.customer_id IN (SELECT customer_id FROM raw_customers), NULL, 'unknown_customer'),
    if(o.plant_id IN (SELECT plant_id FROM ref_plants), NULL, 'unknown_plant'),
    if(o.product_id IN (SELECT product_id FROM ref_products), NULL, 'unknown_product'),
    if(l.order_id IS NULL OR l.batch_id IN (SELECT batch_id FROM raw_batches), NULL, 'unknown_batch'),
    if(l.batch_id IN (SELECT batch_id FROM raw_batches EXCEPT SELECT batch_id FROM batches), 'rejected_batch', NULL),
    if(o.qty_ordered > 0, NULL, 'bad_qty_ordered'),
    if(s.order_id IS NOT NULL AND (coalesce(s.qty_shipped, -1) < 0 OR s.qty_shipped > o.qty_ordered),
        'bad_qty_shipped', NULL)) AS reasons
FROM current_orders o
LEFT JOIN current_shipments s ON s.order_id = o.order_id
LEFT JOIN current_links l ON l.order_id = o.order_id
