SELECT plant_id, product_id,
    CASE WHEN s.order_id IS NULL THEN 'no_shipment' WHEN qty_shipped = 0 THEN 'backorder' ELSE 'partial' END AS kind,
    CASE WHEN 750 - promised_date_day > 90 THEN 'over_90'
         WHEN 750 - promised_date_day > 30 THEN 'up_to_90'
         WHEN 750 - promised_date_day > 0 THEN 'up_to_30'
         WHEN promised_date_day IS NOT NULL THEN 'not_due' ELSE 'no_promise' END AS age_band,
    count(*) AS n_orders, sum(qty_ordered - coalesce(qty_shipped, 0))::BIGINT AS unmet_qty
FROM current_orders o JOIN ref_plants USING (plant_id) JOIN ref_products USING (product_id)
LEFT JOIN current_shipments s ON s.order_id = o.order_id
WHERE qty_ordered > 0 AND (s.order_id IS NULL OR (qty_shipped >= 0 AND qty_shipped < qty_ordered))
GROUP BY plant_id, product_id, kind, age_band
