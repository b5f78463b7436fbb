WITH needs AS (
    SELECT plant_id, product_id, region AS customer_region,
        if(shipped AND delivery_date_day IS NOT NULL,
            greatest(ceil(delivery_date_day - order_date_day), 0), NULL) AS needed
    FROM lines JOIN current_customers USING (customer_id) WHERE order_date_day IS NOT NULL
),
ranked AS (
    SELECT *, count(*) OVER route AS n_order_lines, count(needed) OVER (route ORDER BY needed) AS n_on_time
    FROM needs WINDOW route AS (PARTITION BY plant_id, product_id, customer_region)
)
SELECT plant_id, product_id, customer_region, n_order_lines,
    (min(needed) FILTER (10 * n_on_time >= 9 * n_order_lines))::INT AS lead_days,
    100 * (min(n_on_time) FILTER (10 * n_on_time >= 9 * n_order_lines)) / n_order_lines AS on_time_delivery_pct
FROM ranked GROUP BY plant_id, product_id, customer_region, n_order_lines
