SELECT order_id, transit_days, ship_date_day + transit_days AS eta_day, promised_date_day,
    eta_day > promised_date_day AS expected_late
FROM lines
JOIN (SELECT plant_id, region AS plant_region FROM ref_plants) USING (plant_id)
JOIN (SELECT customer_id, region AS customer_region FROM current_customers) USING (customer_id)
LEFT JOIN ref_transit_lanes USING (plant_region, customer_region)
WHERE shipped AND delivery_date_day IS NULL
