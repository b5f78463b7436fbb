WITH overall AS (SELECT {line_measures}, {batch_measures} FROM (FROM lines UNION ALL BY NAME FROM batches)),
plant_lines AS (SELECT plant_id, {line_measures} FROM lines GROUP BY plant_id),
plant_batches AS (SELECT plant_id, {batch_measures} FROM batches GROUP BY plant_id)
SELECT 'gold_measures' AS export_name, NULL::VARCHAR AS plant_id, measure, value
FROM overall UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'measures_by_plant_order_line', plant_id, measure, value
FROM plant_lines UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (plant_id))))
UNION ALL
SELECT 'measures_by_plant_batch', plant_id, measure, value
FROM plant_batches UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (plant_id))))
