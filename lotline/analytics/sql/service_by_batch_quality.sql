SELECT l.plant_id,
    CASE WHEN deviation_count = 0 THEN 'Pass'
         WHEN deviation_count IN (1, 2) THEN 'Conditional Pass'
         WHEN deviation_count > 2 THEN 'Fail' ELSE 'Unknown' END AS qc_band,
    count(DISTINCT batch_id) AS n_batches_used, {line_measures}
FROM lines l JOIN batches USING (batch_id)
GROUP BY l.plant_id, qc_band
