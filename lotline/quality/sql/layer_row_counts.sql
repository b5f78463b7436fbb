WITH sent AS (
    SELECT 'raw_orders' AS table_name, count(*) AS n_rows, count(DISTINCT order_id) AS n_keys,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM sent_orders)) AS n_versions,
        (SELECT count(*) FROM lines) AS n_kept
    FROM raw_orders
    UNION ALL
    SELECT 'raw_shipments', count(*), count(DISTINCT order_id),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM sent_shipments)), (SELECT count(*) FROM lines)
    FROM raw_shipments
    UNION ALL
    SELECT 'raw_order_batch_link', count(*), count(DISTINCT order_id),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_batch_link)), (SELECT count(*) FROM lines)
    FROM raw_order_batch_link
    UNION ALL
    SELECT 'raw_batches', count(*), count(DISTINCT batch_id),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM sent_batches)), (SELECT count(*) FROM batches)
    FROM raw_batches
    UNION ALL
    SELECT 'raw_customers', count(*), count(DISTINCT customer_id),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)), (SELECT count(*) FROM current_customers)
    FROM raw_customers
)
SELECT table_name, n_rows, n_rows - n_versions AS n_exact_repeats, n_versions - n_keys AS n_superseded,
    n_keys - n_kept AS n_dropped, n_kept
FROM sent
