WITH sent AS (
    SELECT 'raw_orders' AS table_name, extract_day FROM raw_orders
    UNION ALL SELECT 'raw_shipments', extract_day FROM raw_shipments
    UNION ALL SELECT 'raw_order_batch_link', extract_day FROM raw_order_batch_link
    UNION ALL SELECT 'raw_batches', extract_day FROM raw_batches
    UNION ALL SELECT 'raw_customers', extract_day FROM raw_customers
),
grid AS (
    SELECT extract_day,
        unnest(['raw_orders', 'raw_shipments', 'raw_order_batch_link', 'raw_batches', 'raw_customers']) AS table_name
    FROM (SELECT unnest(generate_series(min(extract_day), max(extract_day)))::INT AS extract_day FROM sent)
),
volumes AS (
    SELECT table_name, extract_day, count(sent.extract_day) AS n_rows
    FROM grid LEFT JOIN sent USING (table_name, extract_day)
    GROUP BY table_name, extract_day
),
compared AS (
    SELECT v.table_name, v.extract_day, v.n_rows, if(count(h.n_rows) = 28, median(h.n_rows), NULL) AS expected_rows
    FROM volumes v
    LEFT JOIN volumes h ON h.table_name = v.table_name AND v.extract_day - h.extract_day BETWEEN 1 AND 28
    GROUP BY v.table_name, v.extract_day, v.n_rows
)
SELECT *, CASE WHEN expected_rows IS NULL THEN 'no_history'
               WHEN n_rows BETWEEN expected_rows / 2 AND expected_rows * 2
                 OR pow(n_rows - expected_rows, 2) <= 16 * (expected_rows + 1) THEN 'usual'
               WHEN n_rows > expected_rows THEN 'surge'
               WHEN n_rows > 0 THEN 'short' ELSE 'missing' END AS status
FROM compared
