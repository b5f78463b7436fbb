WITH cells AS (
    SELECT 'raw_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_shipments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_shipments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_batch_link', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_batch_link)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_batches', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_batches)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'raw_orders' AS table_name, column_name, column_type FROM (DESCRIBE raw_orders)
    UNION ALL SELECT 'raw_shipments', column_name, column_type FROM (DESCRIBE raw_shipments)
    UNION ALL SELECT 'raw_order_batch_link', column_name, column_type FROM (DESCRIBE raw_order_batch_link)
    UNION ALL SELECT 'raw_batches', column_name, column_type FROM (DESCRIBE raw_batches)
    UNION ALL SELECT 'raw_customers', column_name, column_type FROM (DESCRIBE raw_customers)
),
typed AS (
    SELECT table_name, column_name, cells.table_name IS NOT NULL AS present, cell,
        column_type = 'DOUBLE' AND isnan(try_cast(cell AS DOUBLE)) AS is_nan,
        if(column_type IN ('INTEGER', 'BIGINT', 'DOUBLE') AND NOT is_nan, try_cast(cell AS DOUBLE), NULL) AS number,
        if(column_type = 'VARCHAR', length(cell), NULL) AS text_length
    FROM declared LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, count(*) FILTER (present) AS n_rows, n_rows - count(cell) AS n_null,
    count(*) FILTER (is_nan) AS n_nan, count(DISTINCT cell) FILTER (NOT is_nan) AS n_distinct,
    min(number) AS min_number, max(number) AS max_number, max(text_length)::INT AS max_length
FROM typed GROUP BY table_name, column_name
