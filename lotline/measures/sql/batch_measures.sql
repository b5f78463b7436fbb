100 * (count(*) FILTER (right_first_time)) / nullif(count(deviation_flag), 0) AS rft_pct,
avg(batch_mfg_cycle_days) AS batch_mfg_cycle_days,
avg(batch_release_cycle_days) AS batch_release_cycle_days,
100 * avg(deviation_flag::INT) AS deviation_rate_per_100_batches,
count(deviation_flag) AS n_batches
