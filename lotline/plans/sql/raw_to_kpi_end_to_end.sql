WITH overall AS (SELECT {line_measures}, {batch_measures} FROM (FROM lines UNION ALL BY NAME FROM batches))
SELECT 'measure' AS section, item, value FROM overall UNPIVOT INCLUDE NULLS (value FOR item IN (COLUMNS(*)))
UNION ALL SELECT 'bronze', 'raw_orders', count(*) FROM raw_orders
UNION ALL SELECT 'bronze', 'raw_shipments', count(*) FROM raw_shipments
UNION ALL SELECT 'bronze', 'raw_order_batch_link', count(*) FROM raw_order_batch_link
UNION ALL SELECT 'bronze', 'raw_batches', count(*) FROM raw_batches
UNION ALL SELECT 'bronze', 'raw_customers', count(*) FROM raw_customers
UNION ALL SELECT 'silver', 'fact_order_line_silver', count(*) FROM lines
UNION ALL SELECT 'silver', 'fact_batch_silver', count(*) FROM batches
UNION ALL SELECT 'silver', 'dim_customer', count(*) FROM current_customers
UNION ALL SELECT 'gold', 'fact_order_line_gold', count(*) FROM lines
UNION ALL SELECT 'gold', 'fact_batch_gold', count(*) FROM batches
UNION ALL SELECT 'dropped', 'order_lines', (SELECT count(*) FROM raw_orders) - count(*) FROM lines
