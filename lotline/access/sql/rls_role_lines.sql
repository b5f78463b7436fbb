SELECT * FROM lines WHERE business_unit = (SELECT arg_min(business_unit, principal) FROM ref_role_units)
