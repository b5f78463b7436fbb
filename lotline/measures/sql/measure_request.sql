SELECT business_unit, region AS plant_region, family, {line_measures}
FROM lines JOIN ref_plants USING (plant_id) JOIN ref_products USING (product_id)
GROUP BY business_unit, region, family
