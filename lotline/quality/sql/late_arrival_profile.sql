WITH dated AS (
    SELECT table_name, sent.extract_day, order_date_day AS day
    FROM (
        SELECT 'raw_orders' AS table_name, order_id, extract_day FROM raw_orders
        UNION ALL SELECT 'raw_shipments', order_id, extract_day FROM raw_shipments
        UNION ALL SELECT 'raw_order_batch_link', order_id, extract_day FROM raw_order_batch_link
    ) sent JOIN current_orders USING (order_id)
    UNION ALL
    SELECT 'raw_batches', sent.extract_day, b.batch_start_day
    FROM raw_batches sent JOIN current_batches b USING (batch_id)
),
counted AS (
    SELECT table_name, greatest(floor(extract_day / 30) - floor(day / 30), 0)::INT AS months_late, count(*) AS n_rows
    FROM dated WHERE day IS NOT NULL GROUP BY table_name, months_late
)
SELECT c.table_name, c.months_late, c.n_rows,
    100 * (sum(o.n_rows) FILTER (o.months_late <= c.months_late))::DOUBLE / sum(o.n_rows) AS covered_pct
FROM counted c JOIN counted o USING (table_name)
GROUP BY c.table_name, c.months_late, c.n_rows
