WITH facts AS (FROM lines UNION ALL BY NAME FROM batches),
periods AS (
    SELECT plant_id, month_index AS reported,
        unnest(['month', 'year', 'last']) AS period,
        unnest([month_index, floor(month_index / 12)::INT * 12, month_index - 12]) AS first_month,
        unnest([month_index, month_index, month_index - 12]) AS last_month
    FROM (SELECT DISTINCT plant_id, month_index FROM facts WHERE month_index IS NOT NULL)
),
measured AS (
    SELECT plant_id, reported, period, {line_measures}, {batch_measures}
    FROM periods JOIN facts USING (plant_id)
    WHERE month_index BETWEEN first_month AND last_month
    GROUP BY plant_id, reported, period
)
SELECT plant_id, reported AS month_index, measure,
    max(value) FILTER (period = 'month') AS month_value,
    max(value) FILTER (period = 'year') AS year_to_date_value,
    max(value) FILTER (period = 'last') AS last_year_value
FROM measured UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (plant_id, reported, period))))
GROUP BY plant_id, reported, measure
