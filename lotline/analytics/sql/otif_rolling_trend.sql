SELECT d.plant_id, d.product_id, d.order_date_day, count(*) AS n_order_lines,
    count(DISTINCT customer_id) AS n_customers, 100 * avg(otif::INT) AS otif_pct,
    100 * sum(qty_shipped)::DOUBLE / sum(qty_ordered) AS order_fill_rate_pct
FROM (SELECT DISTINCT plant_id, product_id, order_date_day FROM lines) d
JOIN lines l ON l.plant_id = d.plant_id AND l.product_id = d.product_id
    AND l.order_date_day BETWEEN d.order_date_day::BIGINT - 89 AND d.order_date_day
GROUP BY d.plant_id, d.product_id, d.order_date_day
