WITH sent AS (
    SELECT 'raw_orders' AS table_name, order_id AS key_value, extract_day, dense_rank() OVER (
        ORDER BY plant_id, product_id, customer_id, order_date_day, promised_date_day, qty_ordered) AS content
    FROM sent_orders
    UNION ALL
    SELECT 'raw_shipments', order_id, extract_day,
        dense_rank() OVER (ORDER BY ship_date_day, delivery_date_day, qty_shipped)
    FROM sent_shipments
    UNION ALL
    SELECT 'raw_order_batch_link', order_id, extract_day, dense_rank() OVER (ORDER BY batch_id)
    FROM raw_order_batch_link
    UNION ALL
    SELECT 'raw_batches', batch_id, extract_day, dense_rank() OVER (
        ORDER BY plant_id, product_id, batch_start_day, batch_mfg_end_day, batch_release_day,
            qc_result, deviation_count, right_first_time)
    FROM sent_batches
    UNION ALL
    SELECT 'raw_customers', customer_id, extract_day, dense_rank() OVER (ORDER BY region, business_unit)
    FROM raw_customers
)
SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT content) AS n_versions,
    min(extract_day) AS first_extract_day, max(extract_day) AS last_extract_day,
    count(DISTINCT content) FILTER (extract_day = last_day) > 1 AS conflict
FROM (SELECT *, max(extract_day) OVER (PARTITION BY table_name, key_value) AS last_day FROM sent)
GROUP BY table_name, key_value HAVING count(*) > 1
