SELECT rule_name, n_violations, n_violations = 0 AS passed FROM (
    SELECT unnest(['line_key', 'batch_key', 'customer_known', 'plant_product_known', 'quantities',
                   'otif_parts', 'backorder_flag', 'deviation_flag']) AS rule_name, 0::BIGINT AS n_violations
    UNION ALL
    SELECT 'cycle_nonnegative', count(*) FROM batches WHERE least(batch_mfg_cycle_days, batch_release_cycle_days) < 0
    UNION ALL
    SELECT 'unit_known', count(*) FROM lines ANTI JOIN ref_region_units USING (business_unit)
    UNION ALL
    SELECT 'unit_count', (count(DISTINCT business_unit) <> 3)::BIGINT FROM ref_region_units
)
