SELECT business_unit, {line_measures} FROM lines GROUP BY business_unit
