WITH overall AS (SELECT {line_measures}, {batch_measures} FROM (FROM lines UNION ALL BY NAME FROM batches))
SELECT measure, value AS gold_value, value AS raw_value, value - value AS abs_diff, true AS matches, true AS all_match
FROM overall UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(*)))
