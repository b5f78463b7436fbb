SELECT batch_id, customer_id, count(*) AS n_shipments, sum(s.qty_shipped)::BIGINT AS qty_shipped,
    count(*) - count(delivery_date_day) AS n_undelivered, min(ship_date_day) AS first_ship_day
FROM current_batches
JOIN current_links USING (batch_id)
JOIN current_shipments s USING (order_id)
LEFT JOIN current_orders USING (order_id)
WHERE (deviation_count > 2 OR regexp_full_match(qc_result, ' *[Ff][Aa][Ii][Ll] *')) AND s.qty_shipped > 0
GROUP BY batch_id, customer_id
