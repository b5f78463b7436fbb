SELECT plant_id, month_index, n_batches, batch_mfg_cycle_days, batch_release_cycle_days,
    coalesce(batch_release_cycle_days - batch_mfg_cycle_days > 1e-9, false) AS release_is_bottleneck
FROM (SELECT plant_id, month_index, {batch_measures} FROM batches GROUP BY plant_id, month_index)
