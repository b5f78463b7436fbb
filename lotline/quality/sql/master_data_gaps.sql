WITH used AS (
    SELECT family, p.region AS plant_region, c.region AS customer_region, l.business_unit, qty_ordered
    FROM lines l
    JOIN ref_products USING (product_id)
    JOIN ref_plants p USING (plant_id)
    JOIN current_customers c USING (customer_id)
),
unmatched AS (
    SELECT 'ref_family_leads' AS table_name, family, qty_ordered
    FROM used WHERE family NOT IN (SELECT family FROM ref_family_leads)
    UNION ALL BY NAME
    SELECT 'ref_transit_lanes' AS table_name, plant_region, customer_region, qty_ordered
    FROM used ANTI JOIN ref_transit_lanes USING (plant_region, customer_region) WHERE customer_region IS NOT NULL
    UNION ALL BY NAME
    SELECT 'ref_region_units' AS table_name, customer_region, qty_ordered
    FROM used WHERE customer_region IS NOT NULL AND customer_region NOT IN (SELECT region FROM ref_region_units)
    UNION ALL BY NAME
    SELECT 'ref_role_units' AS table_name, business_unit, qty_ordered
    FROM used WHERE business_unit IS NOT NULL AND business_unit NOT IN (SELECT business_unit FROM ref_role_units)
)
SELECT table_name, family, plant_region, customer_region, business_unit,
    count(*) AS n_order_lines, sum(u.qty_ordered)::BIGINT AS qty_ordered
FROM unmatched u GROUP BY table_name, family, plant_region, customer_region, business_unit
