WITH overall AS (SELECT {line_measures}, {batch_measures} FROM (FROM lines UNION ALL BY NAME FROM batches)),
mentioned AS (
    SELECT unnest([order_date_day, promised_date_day, ship_date_day, delivery_date_day]) AS day FROM lines
    UNION ALL SELECT unnest([batch_start_day, batch_mfg_end_day, batch_release_day]) FROM batches
    UNION ALL SELECT unnest([0, 719])
)
SELECT 'measure' AS section, item, value FROM overall UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(*)))
UNION ALL SELECT 'bronze', 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'bronze', 'raw_shipments', count(*) FROM raw_shipments
UNION ALL SELECT 'bronze', 'raw_order_batch_link', count(*) FROM raw_order_batch_link
UNION ALL SELECT 'bronze', 'raw_batches', count(*) FROM raw_batches
UNION ALL SELECT 'bronze', 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'dimension', 'dim_customer', count(*) FROM current_customers
UNION ALL SELECT 'dimension', 'dim_date', 30 * (floor(max(day) / 30) - floor(min(day) / 30) + 1) FROM mentioned
UNION ALL SELECT 'region', region, count(*) FROM lines JOIN current_customers USING (customer_id) GROUP BY region
