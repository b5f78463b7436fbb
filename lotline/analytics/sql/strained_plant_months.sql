WITH months AS (SELECT plant_id, month_index, {batch_measures} FROM batches GROUP BY plant_id, month_index),
norms AS (SELECT plant_id, {batch_measures} FROM batches GROUP BY plant_id)
SELECT plant_id, month_index, m.n_batches,
    m.deviation_rate_per_100_batches / nullif(n.deviation_rate_per_100_batches, 0) AS deviation_ratio,
    if(n.batch_mfg_cycle_days > 0, m.batch_mfg_cycle_days / n.batch_mfg_cycle_days, NULL) AS mfg_ratio,
    if(n.batch_release_cycle_days > 0, m.batch_release_cycle_days / n.batch_release_cycle_days, NULL) AS release_ratio,
    coalesce(deviation_ratio > 1 + 1e-9 AND mfg_ratio > 1 + 1e-9 AND release_ratio > 1 + 1e-9, false) AS strained
FROM months m JOIN norms n USING (plant_id)
WHERE month_index IS NOT NULL
