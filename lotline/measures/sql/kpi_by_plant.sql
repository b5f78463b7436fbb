SELECT plant_id, name AS plant_name, region AS plant_region, {line_measures}, {batch_measures}
FROM (FROM lines UNION ALL BY NAME FROM batches) JOIN ref_plants USING (plant_id)
GROUP BY plant_id, name, region
