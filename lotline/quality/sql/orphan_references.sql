WITH mentions AS (
    SELECT 'order_customer' AS relation, customer_id AS id FROM raw_orders
    UNION ALL SELECT 'order_plant', plant_id FROM raw_orders
    UNION ALL SELECT 'order_product', product_id FROM raw_orders
    UNION ALL SELECT 'batch_plant', plant_id FROM raw_batches
    UNION ALL SELECT 'batch_product', product_id FROM raw_batches
    UNION ALL SELECT 'shipment_order', order_id FROM raw_shipments
    UNION ALL SELECT 'link_order', order_id FROM raw_order_batch_link
    UNION ALL SELECT 'link_batch', batch_id FROM raw_order_batch_link
),
parents AS (
    SELECT 'customer' AS parent, customer_id AS id FROM raw_customers
    UNION SELECT 'plant', plant_id FROM ref_plants
    UNION SELECT 'product', product_id FROM ref_products
    UNION SELECT 'order', order_id FROM raw_orders
    UNION SELECT 'batch', batch_id FROM raw_batches
),
missing AS (
    SELECT relation, parent, id, count(*) AS n_rows
    FROM (SELECT *, split_part(relation, '_', 2) AS parent FROM mentions) ANTI JOIN parents USING (parent, id)
    GROUP BY relation, parent, id
)
SELECT relation, m.id AS missing_id, n_rows, min(p.id) AS near_match
FROM missing m LEFT JOIN parents p ON p.parent = m.parent
    AND translate(trim(p.id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
      = translate(trim(m.id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY relation, m.id, n_rows
