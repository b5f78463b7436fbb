SELECT * EXCLUDE (backorder_rate_pct) FROM (
    SELECT 'total' AS level, NULL::INT AS month_index, {line_measures} FROM lines
    UNION ALL
    SELECT 'month', month_index, {line_measures} FROM lines GROUP BY month_index
)
