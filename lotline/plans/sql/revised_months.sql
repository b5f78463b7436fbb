WITH states AS (
    -- Each revision is looked at just before it (through the one below) and just after it.
    SELECT revision, unnest([revision - 1, revision]) AS through
    FROM (SELECT revision FROM ref_plant_changes UNION SELECT revision FROM ref_product_changes)
),
entries AS (
    SELECT 'plant' AS list, plant_id AS id, NULL AS made_in, false AS withdrawn FROM ref_plants
    UNION ALL SELECT 'plant', plant_id, revision, withdrawn FROM ref_plant_changes
    UNION ALL SELECT 'product', product_id, NULL, false FROM ref_products
    UNION ALL SELECT 'product', product_id, revision, withdrawn FROM ref_product_changes
),
lists AS (
    SELECT revision, through, list(id) FILTER (list = 'plant' AND NOT withdrawn) AS plants,
        list(id) FILTER (list = 'product' AND NOT withdrawn) AS products
    FROM (
        FROM states JOIN entries ON made_in IS NULL OR made_in <= through
        QUALIFY row_number() OVER (PARTITION BY revision, through, list, id ORDER BY made_in DESC NULLS LAST) = 1
    )
    GROUP BY revision, through
),
candidates AS (
    SELECT 'batch' AS fact, batch_id AS id, floor(batch_start_day / 30)::INT AS month_index,
        plant_id, product_id, plant_id AS batch_plant, product_id AS batch_product
    FROM current_batches
    UNION ALL
    SELECT 'order_line', order_id, floor(order_date_day / 30)::INT, o.plant_id, o.product_id, b.plant_id, b.product_id
    FROM current_orders o JOIN current_shipments USING (order_id) JOIN current_links USING (order_id)
    JOIN current_customers USING (customer_id) JOIN current_batches b USING (batch_id)
    WHERE qty_ordered > 0 AND qty_shipped BETWEEN 0 AND qty_ordered
),
accepted AS (
    SELECT revision, fact, month_index, bool_or(through < revision) AS before, bool_or(through = revision) AS after
    FROM candidates JOIN lists ON list_contains(plants, plant_id) AND list_contains(plants, batch_plant)
        AND list_contains(products, product_id) AND list_contains(products, batch_product)
    GROUP BY revision, fact, month_index, id
)
SELECT revision, fact, month_index, count(*) FILTER (before) AS n_before, count(*) FILTER (after) AS n_after,
    count(*) FILTER (NOT after) AS n_removed, count(*) FILTER (NOT before) AS n_added,
    n_removed + n_added > 0 AS refreshed
FROM accepted GROUP BY revision, fact, month_index
