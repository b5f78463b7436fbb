WITH wide AS (
    SELECT * EXCLUDE (n_order_lines, n_batches) FROM (
        SELECT plant_id, name AS plant_name, {line_measures}, {batch_measures}
        FROM ref_plants LEFT JOIN (FROM lines UNION ALL BY NAME FROM batches) USING (plant_id)
        GROUP BY plant_id, name
    )
),
targets AS (
    -- DuckDB takes isnan for false where a file's statistics show only numbers.
    SELECT * REPLACE (if(target_value::VARCHAR = 'nan', NULL, target_value) AS target_value) FROM ref_kpi_targets
),
actuals AS (FROM wide UNPIVOT INCLUDE NULLS (actual_value FOR measure IN (COLUMNS(* EXCLUDE (plant_id, plant_name)))))
SELECT plant_id, plant_name, measure, actual_value, target_value,
    if(abs(actual_value - target_value) < 1e-9, 0, actual_value - target_value) AS gap,
    CASE WHEN target_value IS NULL THEN 'no_target'
         WHEN actual_value IS NULL THEN 'no_data'
         WHEN if(regexp_matches(measure, 'backorder|deviation|cycle'), gap <= 0, gap >= 0) THEN 'met'
         ELSE 'missed' END AS status
FROM actuals LEFT JOIN targets USING (plant_id, measure)
