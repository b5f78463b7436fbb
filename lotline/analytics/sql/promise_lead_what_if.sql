SELECT family, shift_days, lead_days, count(*) AS n_order_lines,
    100 * avg(punctual::INT) AS on_time_delivery_pct, 100 * avg((punctual AND in_full_delivery)::INT) AS otif_pct
FROM (
    SELECT *, promised_lead_days + shift_days AS lead_days,
        coalesce(shipped AND delivery_date_day <= order_date_day::BIGINT + lead_days, false) AS punctual
    FROM lines JOIN ref_products USING (product_id)
    JOIN (SELECT *, unnest(range(-20, 21))::INT AS shift_days FROM ref_family_leads) USING (family)
    WHERE order_date_day IS NOT NULL
)
GROUP BY family, shift_days, lead_days
