SELECT order_id, family, order_date_day::DOUBLE + promised_lead_days AS standard_promised_day,
    promised_date_day - standard_promised_day AS promise_gap_days,
    coalesce(promised_date_day, standard_promised_day) AS effective_promised_day
FROM current_orders LEFT JOIN ref_products USING (product_id) LEFT JOIN ref_family_leads USING (family)
