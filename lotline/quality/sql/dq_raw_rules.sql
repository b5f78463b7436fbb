WITH checked AS (
    SELECT 'ordered_positive' AS rule_name, coalesce(qty_ordered, 0) <= 0 AS broken FROM current_orders
    UNION ALL
    SELECT 'shipped_nonnegative', coalesce(qty_shipped, -1) < 0 FROM current_shipments
    UNION ALL
    SELECT 'unshipped_undated', qty_shipped = 0 AND (ship_date_day IS NOT NULL OR delivery_date_day IS NOT NULL)
    FROM current_shipments
    UNION ALL
    SELECT 'shipped_within_ordered', qty_shipped > qty_ordered
    FROM current_orders JOIN current_shipments USING (order_id)
    UNION ALL
    SELECT 'stages_ordered', batch_mfg_end_day < batch_start_day OR batch_release_day < batch_mfg_end_day
    FROM current_batches
    UNION ALL
    SELECT 'rft_consistent',
        coalesce(right_first_time, false) <> coalesce(deviation_count = 0 AND qc_result = 'Pass', false)
    FROM current_batches
)
SELECT rule_name, count(checked.rule_name) AS n_checked, count(*) FILTER (broken) AS n_violations,
    n_violations = 0 AS passed
FROM unnest(['ordered_positive', 'shipped_nonnegative', 'unshipped_undated', 'shipped_within_ordered',
             'stages_ordered', 'rft_consistent']) AS expected(rule_name)
LEFT JOIN checked USING (rule_name)
GROUP BY rule_name
