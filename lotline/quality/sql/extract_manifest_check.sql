WITH received AS (
    SELECT table_name, extract_day, count(*) AS n FROM (
        SELECT 'raw_orders' AS table_name, extract_day FROM raw_orders
        UNION ALL SELECT 'raw_shipments', extract_day FROM raw_shipments
        UNION ALL SELECT 'raw_order_batch_link', extract_day FROM raw_order_batch_link
        UNION ALL SELECT 'raw_batches', extract_day FROM raw_batches
        UNION ALL SELECT 'raw_customers', extract_day FROM raw_customers
    ) GROUP BY table_name, extract_day
),
listed AS (
    SELECT table_name, extract_day, count(*) AS n, if(bool_or(stated_rows IS NULL), NULL, sum(stated_rows)) AS stated
    FROM (SELECT DISTINCT * FROM source_manifest) GROUP BY table_name, extract_day
)
SELECT table_name, extract_day, coalesce(listed.n, 0) AS n_deliveries, stated::BIGINT AS n_stated,
    coalesce(received.n, 0) AS n_rows, n_rows - n_stated AS difference,
    CASE WHEN listed.n IS NULL THEN 'unlisted' WHEN stated IS NULL THEN 'unstated' WHEN difference = 0 THEN 'match'
         WHEN received.n IS NULL THEN 'missing' WHEN difference < 0 THEN 'short' ELSE 'excess' END AS status
FROM received FULL JOIN listed USING (table_name, extract_day)
