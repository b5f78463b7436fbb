WITH daily AS (
    SELECT * FROM raw_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id, extract_day ORDER BY region, business_unit) = 1
),
openings AS (
    SELECT * FROM daily
    WINDOW by_day AS (PARTITION BY customer_id ORDER BY extract_day)
    QUALIFY row_number() OVER by_day = 1
        OR lag(region) OVER by_day IS DISTINCT FROM region
        OR lag(business_unit) OVER by_day IS DISTINCT FROM business_unit
)
SELECT customer_id, extract_day AS valid_from,
    lead(extract_day) OVER (PARTITION BY customer_id ORDER BY extract_day) AS valid_to,
    region, business_unit, valid_to IS NULL AS is_current
FROM openings
