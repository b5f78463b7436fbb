SELECT b.batch_id, b.plant_id, b.batch_start_day,
    count(*) FILTER (o.batch_start_day <= b.batch_start_day AND b.batch_start_day < o.batch_mfg_end_day)
        AS n_in_manufacture,
    count(*) FILTER (o.batch_mfg_end_day <= b.batch_start_day AND b.batch_start_day < o.batch_release_day)
        AS n_awaiting_release
FROM batches b LEFT JOIN batches o ON o.plant_id = b.plant_id AND o.batch_id <> b.batch_id
WHERE b.batch_start_day IS NOT NULL
GROUP BY b.batch_id, b.plant_id, b.batch_start_day
