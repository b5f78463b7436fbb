WITH needs AS (
    SELECT order_id, plant_id, product_id, qty_ordered - qty_shipped AS qty,
        sum(qty) OVER (PARTITION BY plant_id, product_id ORDER BY promised_date_day, order_id) AS reach
    FROM lines WHERE qty_shipped < qty_ordered
),
stock AS (
    SELECT batch_id, plant_id, product_id, batch_yield_units - coalesce(drawn, 0) AS qty,
        sum(qty) OVER (PARTITION BY plant_id, product_id ORDER BY batch_release_day, batch_id) AS reach
    FROM batches JOIN ref_products USING (product_id)
    LEFT JOIN (SELECT batch_id, sum(qty_shipped) AS drawn FROM lines GROUP BY batch_id) USING (batch_id)
    WHERE batch_release_day IS NOT NULL AND qc_result IN ('Pass', 'Conditional Pass') AND qty > 0
)
SELECT order_id, batch_id,
    (least(n.reach, s.reach) - greatest(n.reach - n.qty, s.reach - s.qty))::BIGINT AS allocated_qty
FROM needs n JOIN stock s USING (plant_id, product_id)
WHERE allocated_qty > 0
