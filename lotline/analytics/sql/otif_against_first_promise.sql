WITH firsts AS (
    SELECT order_id, promised_date_day AS first_promise FROM sent_orders WHERE promised_date_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extract_day, promised_date_day) = 1
)
SELECT plant_id, month_index, count(*) AS n_order_lines,
    count(*) FILTER (promised_date_day > first_promise) AS n_postponed,
    100 * avg(otif::INT) AS otif_pct,
    100 * (count(*) FILTER (in_full_delivery AND delivery_date_day <= first_promise)) / count(*)
        AS first_promise_otif_pct
FROM lines LEFT JOIN firsts USING (order_id)
GROUP BY plant_id, month_index
