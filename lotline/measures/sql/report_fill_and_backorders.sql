SELECT plant_id, product_id, base_unit, count(*) AS n_order_lines,
    sum(l.qty_ordered)::BIGINT AS qty_ordered, sum(l.qty_shipped)::BIGINT AS qty_shipped,
    100 * sum(l.qty_shipped)::DOUBLE / sum(l.qty_ordered) AS order_fill_rate_pct,
    100 * avg(backorder::INT) AS backorder_rate_pct
FROM lines l JOIN ref_products USING (product_id)
GROUP BY plant_id, product_id, base_unit
