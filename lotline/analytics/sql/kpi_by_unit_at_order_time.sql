WITH daily AS (
    SELECT * FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id, extract_day ORDER BY region, business_unit) = 1
),
credited AS (
    SELECT l.*, d.business_unit AS unit_at_order FROM lines l JOIN daily d USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY
        if(extract_day > order_date_day, NULL, extract_day) DESC NULLS LAST, extract_day) = 1
)
SELECT unit_at_order, business_unit AS current_unit, {line_measures}
FROM credited GROUP BY unit_at_order, business_unit
