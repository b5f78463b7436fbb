SELECT customer_id, region, c.business_unit AS stated_unit, r.business_unit AS derived_unit,
    CASE WHEN derived_unit IS NULL THEN 'unknown_region'
         WHEN stated_unit IS NULL THEN 'missing_unit' ELSE 'wrong_unit' END AS problem,
    (SELECT count(*) FROM current_orders o WHERE o.customer_id = c.customer_id) AS n_orders
FROM current_customers c LEFT JOIN ref_region_units r USING (region)
WHERE NOT coalesce(c.business_unit = r.business_unit, false)
