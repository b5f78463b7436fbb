SELECT principal, business_unit, {line_measures}
FROM lines JOIN ref_role_units USING (business_unit)
GROUP BY principal, business_unit
