WITH direct_batches AS (
    SELECT batch_id, right_first_time,
        batch_mfg_end_day - batch_start_day AS batch_mfg_cycle_days,
        batch_release_day - batch_mfg_end_day AS batch_release_cycle_days,
        coalesce(deviation_count > 0, false) AS deviation_flag
    FROM sent_batches WHERE plant_id IN (SELECT plant_id FROM ref_plants)
),
direct_lines AS (
    SELECT qty_ordered, qty_shipped,
        coalesce(qty_shipped > 0 AND delivery_date_day <= promised_date_day, false) AS on_time_delivery,
        qty_shipped = qty_ordered AS in_full_delivery,
        on_time_delivery AND in_full_delivery AS otif,
        qty_shipped = 0 AS backorder
    FROM sent_orders
    JOIN sent_shipments USING (order_id)
    JOIN raw_order_batch_link USING (order_id)
    JOIN (SELECT DISTINCT customer_id, region, business_unit FROM raw_customers) USING (customer_id)
    JOIN direct_batches USING (batch_id)
    WHERE plant_id IN (SELECT plant_id FROM ref_plants) AND qty_ordered > 0 AND qty_shipped BETWEEN 0 AND qty_ordered
),
direct AS (SELECT {line_measures}, {batch_measures} FROM (FROM direct_lines UNION ALL BY NAME FROM direct_batches)),
gold AS (SELECT {line_measures}, {batch_measures} FROM (FROM lines UNION ALL BY NAME FROM batches))
SELECT measure, direct_value, gold_value,
    coalesce(abs(direct_value - gold_value) < 1e-9, direct_value IS NULL AND gold_value IS NULL) AS matches
FROM (FROM direct UNPIVOT INCLUDE NULLS (direct_value FOR measure IN (COLUMNS(*))))
JOIN (FROM gold UNPIVOT INCLUDE NULLS (gold_value FOR measure IN (COLUMNS(*)))) USING (measure)
