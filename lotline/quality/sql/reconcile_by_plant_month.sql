WITH both_sides AS (
    SELECT true AS published, * FROM (FROM past_lines UNION ALL BY NAME FROM past_batches)
    UNION ALL
    SELECT false, * FROM (FROM lines UNION ALL BY NAME FROM batches)
),
cells AS (
    SELECT * REPLACE (nullif(n_order_lines, 0) AS n_order_lines, nullif(n_batches, 0) AS n_batches)
    FROM (
        SELECT published, plant_id, month_index, {line_measures}, {batch_measures}
        FROM both_sides GROUP BY published, plant_id, month_index)
),
compared AS (
    SELECT plant_id, month_index, measure,
        max(value) FILTER (published) AS published_value,
        max(value) FILTER (NOT published) AS source_value,
        CASE WHEN published_value IS NULL THEN 'only_source'
             WHEN source_value IS NULL THEN 'only_published'
             WHEN abs(published_value - source_value) >= 1e-9 THEN 'differs' END AS status
    FROM cells UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (published, plant_id, month_index))))
    GROUP BY plant_id, month_index, measure
)
SELECT * FROM compared WHERE status IS NOT NULL
