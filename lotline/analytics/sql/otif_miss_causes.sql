SELECT l.plant_id, l.month_index,
    CASE WHEN backorder THEN 'backorder'
         WHEN on_time_delivery AND NOT in_full_delivery THEN 'short_only'
         WHEN promised_date_day IS NULL THEN 'no_promise'
         WHEN batch_release_day > promised_date_day THEN 'released_late'
         WHEN ship_date_day > promised_date_day THEN 'shipped_late'
         WHEN delivery_date_day IS NULL THEN 'undelivered' ELSE 'late_in_transit' END AS cause,
    count(*) AS n_missed, sum(l.qty_ordered)::BIGINT AS qty_ordered,
    100 * count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY l.plant_id, l.month_index) AS share_pct
FROM lines l JOIN batches USING (batch_id)
WHERE NOT otif GROUP BY l.plant_id, l.month_index, cause
