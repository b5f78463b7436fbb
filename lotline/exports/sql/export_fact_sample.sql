SELECT * FROM lines ORDER BY order_id LIMIT 500
