SELECT month_index, {line_measures}, {batch_measures}
FROM (FROM lines UNION ALL BY NAME FROM batches)
GROUP BY month_index
