SELECT plant_region, customer_region, {line_measures}, max(transit_days) AS standard_transit_days,
    avg(delivery_date_day - ship_date_day) FILTER (shipped AND delivery_date_day - ship_date_day >= 0)
        AS actual_transit_days
FROM lines
JOIN (SELECT plant_id, region AS plant_region FROM ref_plants) USING (plant_id)
JOIN (SELECT customer_id, region AS customer_region FROM current_customers) USING (customer_id)
LEFT JOIN ref_transit_lanes USING (plant_region, customer_region)
GROUP BY plant_region, customer_region
