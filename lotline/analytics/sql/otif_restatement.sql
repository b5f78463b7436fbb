WITH arrivals AS (
    SELECT floor(extract_day / 30)::INT AS month FROM (
        FROM raw_orders UNION ALL BY NAME FROM raw_shipments UNION ALL BY NAME FROM raw_order_batch_link
        UNION ALL BY NAME FROM raw_batches UNION ALL BY NAME FROM raw_customers)
),
closes AS (SELECT unnest(range(min(month), max(month) + 1))::INT AS close_month FROM arrivals),
orders_then AS (
    FROM sent_orders JOIN closes ON extract_day <= 30 * close_month + 29
    QUALIFY row_number() OVER (PARTITION BY close_month, order_id ORDER BY extract_day DESC,
        plant_id, product_id, customer_id, order_date_day, promised_date_day, qty_ordered) = 1
),
shipments_then AS (
    FROM sent_shipments JOIN closes ON extract_day <= 30 * close_month + 29
    QUALIFY row_number() OVER (PARTITION BY close_month, order_id ORDER BY extract_day DESC,
        ship_date_day, delivery_date_day, qty_shipped) = 1
),
links_then AS (
    FROM raw_order_batch_link JOIN closes ON extract_day <= 30 * close_month + 29
    QUALIFY row_number() OVER (PARTITION BY close_month, order_id ORDER BY extract_day DESC, batch_id) = 1
),
batches_then AS (
    FROM raw_batches JOIN closes ON extract_day <= 30 * close_month + 29
    QUALIFY row_number() OVER (PARTITION BY close_month, batch_id ORDER BY extract_day DESC, plant_id, product_id) = 1
),
customers_then AS (
    SELECT DISTINCT close_month, customer_id FROM raw_customers JOIN closes ON extract_day <= 30 * close_month + 29
)
SELECT close_month, floor(order_date_day / 30)::INT AS month_index, count(*) AS n_order_lines,
    count(*) FILTER (qty_shipped = qty_ordered AND delivery_date_day <= promised_date_day) AS n_otif,
    100 * n_otif / n_order_lines AS otif_pct
FROM orders_then o
JOIN shipments_then USING (close_month, order_id)
JOIN links_then USING (close_month, order_id)
JOIN batches_then b USING (close_month, batch_id)
JOIN customers_then USING (close_month, customer_id)
WHERE o.plant_id IN (SELECT plant_id FROM ref_plants) AND o.product_id IN (SELECT product_id FROM ref_products)
  AND b.plant_id IN (SELECT plant_id FROM ref_plants) AND b.product_id IN (SELECT product_id FROM ref_products)
  AND qty_ordered > 0 AND qty_shipped BETWEEN 0 AND qty_ordered
GROUP BY close_month, month_index
