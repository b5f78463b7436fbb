WITH seen AS (FROM lines JOIN ref_role_units USING (business_unit)),
page_rows AS (
    SELECT 'fill' AS page, * EXCLUDE (month_index) FROM seen
    UNION ALL BY NAME SELECT 'plant' AS page, * EXCLUDE (month_index, product_id) FROM seen
    UNION ALL BY NAME SELECT 'trend' AS page, * EXCLUDE (plant_id, product_id) FROM seen
    UNION ALL BY NAME SELECT 'scorecard' AS page, * EXCLUDE (month_index, plant_id, product_id) FROM seen
    UNION ALL BY NAME SELECT 'sample' AS page, * EXCLUDE (month_index, plant_id, product_id) FROM seen
        QUALIFY row_number() OVER (PARTITION BY principal ORDER BY order_id) <= 500
    UNION ALL BY NAME SELECT 'plant' AS page, * EXCLUDE (month_index, product_id) FROM batches, ref_role_units
    UNION ALL BY NAME SELECT unnest(['scorecard', 'sample']) AS page, principal FROM ref_role_units
)
SELECT * REPLACE (if(page = 'plant', n_batches, NULL) AS n_batches) FROM (
    SELECT principal, page, month_index, plant_id, product_id, {line_measures}, {batch_measures}
    FROM page_rows GROUP BY principal, page, month_index, plant_id, product_id
)
