WITH waits AS (
    SELECT plant_id, family, coalesce(shipped AND delivery_date_day <= 750, false) AS delivered,
        if(delivered, greatest(ceil(delivery_date_day - order_date_day), 0), 750 - order_date_day)::INT AS elapsed_days
    FROM lines JOIN ref_products USING (product_id) WHERE order_date_day <= 750
),
steps AS (
    SELECT plant_id, family, elapsed_days, n_at_risk, count(*) AS n_delivered
    FROM (SELECT *, count(*) OVER (PARTITION BY plant_id, family ORDER BY elapsed_days DESC) AS n_at_risk FROM waits)
    WHERE delivered GROUP BY plant_id, family, elapsed_days, n_at_risk
)
SELECT *,
    product(1 - n_delivered / n_at_risk) OVER (PARTITION BY plant_id, family ORDER BY elapsed_days) AS share_waiting
FROM steps
