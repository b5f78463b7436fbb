SELECT principal, order_id, plant_id, p.region AS plant_region, product_id, family, customer_id,
    c.region AS customer_region, lines.business_unit, month_index, qty_ordered, qty_shipped,
    qty_ordered - qty_shipped AS qty_short, backorder, on_time_delivery, otif
FROM lines JOIN ref_role_units USING (business_unit) JOIN ref_plants p USING (plant_id)
JOIN ref_products USING (product_id) JOIN current_customers c USING (customer_id)
WHERE (month_index BETWEEN 12 AND 23 OR month_index IS NULL)
  AND family IN (SELECT DISTINCT family FROM ref_products ORDER BY family LIMIT 2)
  AND p.region = (SELECT min(region) FROM ref_plants)
  AND NOT in_full_delivery
