WITH mentioned AS (
    SELECT unnest([order_date_day, promised_date_day, ship_date_day, delivery_date_day]) AS day FROM lines
    UNION ALL SELECT unnest([batch_start_day, batch_mfg_end_day, batch_release_day]) FROM batches
    UNION ALL SELECT unnest([0, 719])
),
days AS (
    SELECT unnest(range(floor(min(day) / 30)::BIGINT * 30, floor(max(day) / 30)::BIGINT * 30 + 30)) AS day_index
    FROM mentioned
)
SELECT day_index, floor(day_index / 30)::INT AS month_index FROM days
