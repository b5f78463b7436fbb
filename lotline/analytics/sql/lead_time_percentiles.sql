WITH durations AS (
    SELECT plant_id, family, unnest(['order_to_ship', 'transit', 'order_to_delivery']) AS stage,
        unnest([ship_date_day - order_date_day, delivery_date_day - ship_date_day,
                delivery_date_day - order_date_day]) AS days
    FROM lines JOIN ref_products USING (product_id) WHERE shipped
),
sorted AS (
    SELECT plant_id, family, stage, count(*) AS n_values, list(days ORDER BY days) AS ascending
    FROM durations WHERE days >= 0 GROUP BY plant_id, family, stage
)
SELECT plant_id, family, stage, n_values,
    ascending[(50 * n_values + 99) // 100] AS p50_days, ascending[(90 * n_values + 99) // 100] AS p90_days,
    ascending[(99 * n_values + 99) // 100] AS p99_days, ascending[n_values] AS max_days
FROM sorted
