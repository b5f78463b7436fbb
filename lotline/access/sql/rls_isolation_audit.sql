SELECT business_unit, count(order_id) AS n_order_lines, count(principal) AS n_principals,
    if(n_principals > 0, n_order_lines, 0) AS n_visible,
    if(n_principals > 0, 0, n_order_lines) AS unassigned_rows,
    0::BIGINT AS n_leaked
FROM (FROM lines UNION ALL BY NAME FROM ref_role_units)
GROUP BY business_unit
