100 * avg(otif::INT) AS otif_pct,
100 * sum(qty_shipped)::DOUBLE / sum(qty_ordered) AS order_fill_rate_pct,
100 * avg(on_time_delivery::INT) AS on_time_delivery_pct,
100 * avg(in_full_delivery::INT) AS in_full_delivery_pct,
100 * avg(backorder::INT) AS backorder_rate_pct,
count(otif) AS n_order_lines
