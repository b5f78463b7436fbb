WITH customers AS (
    SELECT customer_id, business_unit, count(*) AS n_order_lines, count(*) FILTER (NOT otif) AS n_missed,
        sum(l.qty_ordered)::BIGINT AS qty_ordered, 100 * avg(otif::INT) AS otif_pct,
        100 * sum(qty_shipped)::DOUBLE / sum(l.qty_ordered) AS order_fill_rate_pct
    FROM lines l GROUP BY customer_id, business_unit
)
SELECT *, rank() OVER (PARTITION BY business_unit ORDER BY n_missed DESC) AS miss_rank,
    CASE WHEN 100 * (sum(qty_ordered) OVER by_volume - qty_ordered) < 80 * sum(qty_ordered) OVER () THEN 'A'
         WHEN 100 * (sum(qty_ordered) OVER by_volume - qty_ordered) < 95 * sum(qty_ordered) OVER () THEN 'B'
         ELSE 'C' END AS volume_class
FROM customers WINDOW by_volume AS (ORDER BY qty_ordered DESC, customer_id)
