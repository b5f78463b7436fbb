SELECT reason, count(*) AS n_orders, count(*) FILTER (reason = reasons) AS n_sole_reason
FROM (SELECT reasons, unnest(string_split(reasons, ',')) AS reason FROM ({assessed_orders}) WHERE reasons <> '')
GROUP BY reason
