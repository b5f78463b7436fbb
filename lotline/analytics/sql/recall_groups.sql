WITH RECURSIVE failed AS (
    SELECT batch_id, product_id FROM batches
    WHERE deviation_count > 2 OR regexp_full_match(qc_result, ' *[Ff][Aa][Ii][Ll] *')
),
receipts AS (
    SELECT batch_id, f.product_id, customer_id, floor(ship_date_day) AS day
    FROM lines JOIN failed f USING (batch_id) WHERE shipped
),
links AS MATERIALIZED (
    SELECT DISTINCT a.batch_id AS one, b.batch_id AS other
    FROM receipts a JOIN receipts b USING (product_id, customer_id) WHERE abs(a.day - b.day) <= 120
),
reachable AS (
    SELECT batch_id, product_id, batch_id AS reached FROM failed
    UNION
    SELECT batch_id, product_id, other FROM reachable JOIN links ON one = reached
)
SELECT batch_id, product_id, min(reached) AS group_id, count(*) AS group_size
FROM reachable GROUP BY batch_id, product_id
