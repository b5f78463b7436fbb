WITH cells AS (
    SELECT month_index, plant_id, product_id, 100 * avg(otif::INT) AS rate,
        count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY month_index) AS weight
    FROM lines WHERE month_index IS NOT NULL GROUP BY month_index, plant_id, product_id
)
SELECT month_index, plant_id, product_id,
    (coalesce(later.weight, 0) - coalesce(earlier.weight, 0)) * coalesce(earlier.rate, later.rate) AS mix_points,
    coalesce(later.weight * (later.rate - earlier.rate), 0) AS rate_points
FROM cells later
FULL JOIN (SELECT * REPLACE (month_index + 1 AS month_index) FROM cells) earlier
    USING (month_index, plant_id, product_id)
WHERE month_index IN (SELECT month_index FROM cells INTERSECT SELECT month_index + 1 FROM cells)
