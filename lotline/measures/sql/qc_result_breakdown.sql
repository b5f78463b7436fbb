SELECT qc_result, count(*) AS n_batches,
    100 * avg(coalesce(right_first_time, false)::INT) AS rft_pct,
    100 * avg(deviation_flag::INT) AS deviation_rate_per_100_batches,
    avg(b.batch_release_cycle_days) AS batch_release_cycle_days
FROM batches b GROUP BY qc_result
