SELECT *, 100 * n_missed / nullif(sum(n_missed) OVER (PARTITION BY principal), 0) AS missed_share_pct
FROM (
    SELECT principal, customer_id, region, count(*) AS n_order_lines, count(*) FILTER (NOT otif) AS n_missed
    FROM lines JOIN ref_role_units USING (business_unit) JOIN current_customers USING (customer_id)
    GROUP BY principal, customer_id, region
)
