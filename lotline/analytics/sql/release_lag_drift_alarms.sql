WITH RECURSIVE series AS MATERIALIZED (
    SELECT batch_id, plant_id, product_id, round(batch_release_cycle_days * 24)::BIGINT AS lag_hours,
        row_number() OVER (PARTITION BY plant_id, product_id ORDER BY batch_release_day, batch_id) AS place
    FROM batches WHERE batch_release_cycle_days >= 0
),
chart AS (
    SELECT *, greatest(lag_hours - 120, 0) AS excess_hours FROM series WHERE place = 1
    UNION ALL
    SELECT s.*, greatest(if(c.excess_hours > 480, 0, c.excess_hours) + s.lag_hours - 120, 0)
    FROM chart c JOIN series s ON s.plant_id = c.plant_id AND s.product_id = c.product_id AND s.place = c.place + 1
)
SELECT * EXCLUDE (place), excess_hours > 480 AS alarm FROM chart
