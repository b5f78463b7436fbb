SELECT
    coalesce(nullif(concat_ws('_',
        if(grouping(plant_id) = 0, 'plant', NULL),
        if(grouping(family) = 0, 'family', NULL),
        if(grouping(month_index) = 0, 'month', NULL)), ''), 'total') AS grouped_by,
    plant_id, family, month_index, {line_measures}, {batch_measures}
FROM (FROM lines UNION ALL BY NAME FROM batches) JOIN ref_products USING (product_id)
GROUP BY CUBE (plant_id, family, month_index)
