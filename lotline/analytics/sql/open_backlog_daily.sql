WITH days AS (SELECT plant_id, unnest(range(0, 750))::INT AS day_index FROM ref_plants),
booked AS (
    SELECT plant_id, order_date_day, promised_date_day, qty_ordered,
        coalesce(if(qty_shipped > 0, delivery_date_day, NULL), 'Infinity'::DOUBLE) AS closed_on
    FROM current_orders LEFT JOIN current_shipments USING (order_id) WHERE qty_ordered > 0
)
SELECT d.plant_id, day_index, count(qty_ordered) AS n_open, coalesce(sum(qty_ordered), 0)::BIGINT AS open_qty,
    count(*) FILTER (promised_date_day < day_index) AS n_overdue
FROM days d LEFT JOIN booked b ON b.plant_id = d.plant_id AND order_date_day <= day_index AND day_index < closed_on
GROUP BY d.plant_id, day_index
