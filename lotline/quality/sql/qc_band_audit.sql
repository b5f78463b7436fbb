SELECT batch_id,
    CASE WHEN deviation_count = 0 THEN 'Pass'
         WHEN deviation_count IN (1, 2) THEN 'Conditional Pass'
         WHEN deviation_count > 2 THEN 'Fail' END AS derived_qc_result,
    if(deviation_count >= 0, deviation_count = 0, NULL) AS derived_rft,
    coalesce(qc_result = derived_qc_result, false) AS qc_agrees,
    coalesce(right_first_time = derived_rft, false) AS rft_agrees
FROM current_batches
