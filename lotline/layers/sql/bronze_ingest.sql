WITH landed AS (
    SELECT 'raw_orders' AS table_name, nullif(plant_id, '') AS plant_id, order_id AS id FROM raw_orders
    UNION ALL SELECT 'raw_shipments', NULL, order_id FROM raw_shipments
    UNION ALL SELECT 'raw_order_batch_link', NULL, order_id FROM raw_order_batch_link
    UNION ALL SELECT 'raw_batches', nullif(plant_id, ''), batch_id FROM raw_batches
    UNION ALL SELECT 'raw_customers', NULL, customer_id FROM raw_customers
)
SELECT table_name, plant_id, count(*) AS n_rows, count(DISTINCT id) AS n_keys, 1 AS ingested_run
FROM landed GROUP BY table_name, plant_id
