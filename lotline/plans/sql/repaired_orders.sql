WITH parents AS (
    SELECT kind, id, translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS loose
    FROM (
        SELECT 'customer' AS kind, customer_id AS id FROM raw_customers
        UNION SELECT 'plant', plant_id FROM ref_plants
        UNION SELECT 'product', product_id FROM ref_products
        UNION SELECT 'batch', batch_id FROM raw_batches
    )
),
unknown_ids AS (
    FROM (
        SELECT unnest(['customer', 'plant', 'product']) AS kind, unnest([customer_id, plant_id, product_id]) AS id
        FROM current_orders
        UNION SELECT unnest(['plant', 'product']), unnest([plant_id, product_id]) FROM current_batches
        UNION SELECT 'batch', batch_id FROM current_links
    ) ANTI JOIN parents USING (kind, id)
),
fixes AS (
    SELECT u.kind, u.id AS sent, min(p.id) AS meant
    FROM unknown_ids u JOIN parents p ON p.kind = u.kind
        AND p.loose = translate(trim(u.id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    GROUP BY u.kind, u.id
),
fixed_orders AS (
    SELECT * REPLACE (
        coalesce((SELECT meant FROM fixes WHERE kind = 'customer' AND sent = customer_id), customer_id) AS customer_id,
        coalesce((SELECT meant FROM fixes WHERE kind = 'plant' AND sent = plant_id), plant_id) AS plant_id,
        coalesce((SELECT meant FROM fixes WHERE kind = 'product' AND sent = product_id), product_id) AS product_id)
    FROM current_orders
),
fixed_batches AS (
    SELECT * REPLACE (
        coalesce((SELECT meant FROM fixes WHERE kind = 'plant' AND sent = plant_id), plant_id) AS plant_id,
        coalesce((SELECT meant FROM fixes WHERE kind = 'product' AND sent = product_id), product_id) AS product_id)
    FROM current_batches
),
fixed_links AS (
    SELECT * REPLACE (
        coalesce((SELECT meant FROM fixes WHERE kind = 'batch' AND sent = batch_id), batch_id) AS batch_id)
    FROM current_links
),
as_sent AS (FROM ({assessed_orders}) WHERE reasons != ''),
as_fixed AS (
    WITH raw_orders AS (FROM fixed_orders), raw_batches AS (FROM fixed_batches),
        raw_order_batch_link AS (FROM fixed_links),
        {star}
    SELECT a.*, lines.otif FROM ({assessed_orders}) a LEFT JOIN lines USING (order_id)
)
SELECT order_id, f.customer_id, f.plant_id, f.product_id, as_fixed.batch_id,
    (f.customer_id IS DISTINCT FROM o.customer_id)::INT + (f.plant_id IS DISTINCT FROM o.plant_id)::INT
        + (f.product_id IS DISTINCT FROM o.product_id)::INT
        + (as_fixed.batch_id IS DISTINCT FROM as_sent.batch_id)::INT AS n_repaired,
    nullif(as_fixed.reasons, '') AS reasons_after, as_fixed.reasons = '' AS readmitted, otif
FROM as_sent JOIN as_fixed USING (order_id) JOIN current_orders o USING (order_id) JOIN fixed_orders f USING (order_id)
