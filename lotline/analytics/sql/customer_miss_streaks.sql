WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date_day, order_id) AS place,
        place - row_number() OVER (PARTITION BY customer_id, otif ORDER BY order_date_day, order_id) AS island,
        count(*) OVER (PARTITION BY customer_id) AS last_place
    FROM lines WHERE order_date_day IS NOT NULL
)
SELECT customer_id, arg_min(order_id, place) AS first_order_id, arg_max(order_id, place) AS last_order_id,
    min(order_date_day) AS first_day, max(order_date_day) AS last_day, count(*) AS n_missed,
    bool_or(place = last_place) AS ongoing
FROM numbered WHERE NOT otif GROUP BY customer_id, island HAVING count(*) >= 3
