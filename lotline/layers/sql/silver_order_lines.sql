SELECT * EXCLUDE (business_unit, shipped, on_time_delivery, in_full_delivery, otif, backorder) FROM lines
