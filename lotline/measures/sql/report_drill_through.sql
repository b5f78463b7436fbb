WITH cell AS (
    SELECT plant_id, product_id FROM lines GROUP BY plant_id, product_id
    ORDER BY count(*) FILTER (backorder) DESC, plant_id, product_id LIMIT 1
)
SELECT order_id, plant_id, product_id, customer_id, business_unit, batch_id, month_index,
    qty_ordered, qty_shipped, qty_ordered - qty_shipped AS qty_short, backorder, otif
FROM lines JOIN cell USING (plant_id, product_id)
