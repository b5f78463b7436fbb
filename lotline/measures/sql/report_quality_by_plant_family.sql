SELECT plant_id, family, count(*) AS n_batches,
    100 * avg(coalesce(right_first_time, false)::INT) AS rft_pct,
    100 * avg(deviation_flag::INT) AS deviation_rate_per_100_batches,
    count(*) FILTER (qc_result = 'Pass') AS n_pass,
    count(*) FILTER (qc_result = 'Conditional Pass') AS n_conditional_pass,
    count(*) FILTER (qc_result = 'Fail') AS n_fail,
    count(*) FILTER (qc_result IS NULL OR qc_result NOT IN ('Pass', 'Conditional Pass', 'Fail')) AS n_other
FROM batches JOIN ref_products USING (product_id)
GROUP BY plant_id, family
