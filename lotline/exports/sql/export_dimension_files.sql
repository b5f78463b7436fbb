SELECT 'dim_plant' AS dimension, plant_id AS member,
    unnest(['plant_id', 'name', 'region']) AS attribute, unnest([plant_id, name, region]) AS value
FROM ref_plants
UNION ALL
SELECT 'dim_product', product_id, unnest(['product_id', 'family', 'base_unit', 'batch_yield_units']),
    unnest([product_id, family, base_unit, batch_yield_units::VARCHAR])
FROM ref_products
UNION ALL
SELECT DISTINCT 'dim_business_unit', business_unit, 'business_unit', business_unit FROM ref_region_units
