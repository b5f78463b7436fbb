WITH lost AS (SELECT * FROM ({assessed_orders}) WHERE reasons = 'rejected_batch')
SELECT batch_id,
    NOT EXISTS (FROM ref_plants p WHERE p.plant_id = b.plant_id) AS unknown_plant,
    NOT EXISTS (FROM ref_products p WHERE p.product_id = b.product_id) AS unknown_product,
    (SELECT count(*) FROM current_links l WHERE l.batch_id = b.batch_id) AS n_links,
    (SELECT count(*) FROM lost WHERE lost.batch_id = b.batch_id) AS n_lost_lines,
    (SELECT coalesce(sum(qty_ordered), 0)::BIGINT FROM lost WHERE lost.batch_id = b.batch_id) AS lost_qty
FROM current_batches b
WHERE batch_id NOT IN (SELECT batch_id FROM batches)
