SELECT * FROM (
    SELECT order_id, batch_id,
        l.plant_id <> b.plant_id AS other_plant,
        l.product_id <> b.product_id AS other_product,
        coalesce(ship_date_day < batch_release_day, false) AS before_release,
        (sum(qty_shipped) OVER (PARTITION BY batch_id ORDER BY ship_date_day, order_id))::BIGINT AS drawn_qty,
        drawn_qty > batch_yield_units AS over_yield
    FROM lines l JOIN batches b USING (batch_id) JOIN ref_products p ON p.product_id = b.product_id
    WHERE shipped
)
WHERE other_plant OR other_product OR before_release OR over_yield
