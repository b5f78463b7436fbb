WITH line_groups AS (
    SELECT grouping(plant_id, product_id) AS depth, {line_measures} FROM lines
    GROUP BY GROUPING SETS ((), (plant_id), (plant_id, product_id, month_index))
),
batch_groups AS (
    SELECT grouping(plant_id, product_id) AS depth, {batch_measures} FROM batches
    GROUP BY GROUPING SETS ((), (plant_id), (plant_id, product_id, month_index))
),
observed AS (
    FROM (SELECT * EXCLUDE (n_order_lines) FROM line_groups)
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (depth))))
    UNION ALL
    FROM (SELECT * EXCLUDE (n_batches) FROM batch_groups)
        UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (depth))))
),
expected AS (
    SELECT unnest(['total', 'plant', 'cell']) AS level, unnest([3, 1, 0]) AS depth, measure
    FROM (SELECT DISTINCT measure FROM observed)
)
SELECT level, measure, count(observed.depth) AS n_groups, n_groups - count(value) AS n_missing,
    count(*) FILTER (if(measure LIKE '%cycle_days', value <= 1e-9, value < 0 OR value > 100)) AS n_out_of_range,
    min(value) AS min_value, max(value) AS max_value
FROM expected LEFT JOIN observed USING (depth, measure)
GROUP BY level, measure
