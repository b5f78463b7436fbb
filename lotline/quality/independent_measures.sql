-- The measures straight from the extracts, in Spark SQL. This statement is the second opinion on
-- the layers and must share no code with them: change it only when a business rule changes.
--
-- The current row of a key is ranked first by latest arrival and then by its smallest values. Order ids
-- all start alike, so they are sorted by their hash first. The rebalance hints give each semi join
-- shuffles of its own, which lets adaptive execution split a hot batch or customer.
WITH ranked_orders AS (
    SELECT *, row_number() OVER (PARTITION BY id_hash, order_id ORDER BY extract_day DESC,
        plant_id NULLS LAST, product_id NULLS LAST, customer_id NULLS LAST, order_date_day NULLS LAST,
        promised NULLS LAST, qty_ordered NULLS LAST) AS place
    FROM (
        SELECT *, hash(order_id) AS id_hash, if(isnan(promised_date_day), NULL, promised_date_day) AS promised
        FROM {raw_orders})
),
ranked_shipments AS (
    SELECT *, row_number() OVER (PARTITION BY id_hash, order_id ORDER BY extract_day DESC,
        sent NULLS LAST, delivered NULLS LAST, qty_shipped NULLS LAST) AS place
    FROM (
        SELECT *, hash(order_id) AS id_hash,
            if(isnan(ship_date_day), NULL, ship_date_day) AS sent,
            if(isnan(delivery_date_day), NULL, delivery_date_day) AS delivered
        FROM {raw_shipments})
),
ranked_links AS (
    SELECT *, row_number() OVER (PARTITION BY id_hash, order_id ORDER BY extract_day DESC, batch_id NULLS LAST) AS place
    FROM (SELECT *, hash(order_id) AS id_hash FROM {raw_order_batch_link})
),
ranked_batches AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY extract_day DESC,
        plant_id NULLS LAST, product_id NULLS LAST, batch_start_day NULLS LAST, made NULLS LAST,
        released NULLS LAST, qc_result NULLS LAST, deviation_count NULLS LAST, right_first_time NULLS LAST) AS place
    FROM (
        SELECT *,
            if(isnan(batch_mfg_end_day), NULL, batch_mfg_end_day) AS made,
            if(isnan(batch_release_day), NULL, batch_release_day) AS released
        FROM {raw_batches})
),
valid_batches AS (
    SELECT * FROM ranked_batches
    WHERE place = 1
      AND plant_id IN (SELECT plant_id FROM {ref_plants})
      AND product_id IN (SELECT product_id FROM {ref_products})
),
valid_lines AS (
    SELECT /*+ MERGE(s, l) */
        o.qty_ordered, s.qty_shipped, coalesce(s.qty_shipped > 0 AND s.delivered <= o.promised, false) AS punctual
    FROM ranked_orders o
    JOIN ranked_shipments s USING (id_hash, order_id)
    JOIN ranked_links l USING (id_hash, order_id)
    WHERE o.place = 1 AND s.place = 1 AND l.place = 1
      AND o.qty_ordered > 0
      AND s.qty_shipped BETWEEN 0 AND o.qty_ordered
      AND o.plant_id IN (SELECT plant_id FROM {ref_plants})
      AND o.product_id IN (SELECT product_id FROM {ref_products})
      AND l.batch_id IN (SELECT /*+ REBALANCE */ batch_id FROM valid_batches)
      AND o.customer_id IN (SELECT /*+ REBALANCE */ DISTINCT customer_id FROM {raw_customers})
),
figures AS (
    SELECT map(
        'otif_pct', 100 * avg(int(punctual AND qty_shipped = qty_ordered)),
        'order_fill_rate_pct', 100 * (sum(qty_shipped) / sum(qty_ordered)),
        'on_time_delivery_pct', 100 * avg(int(punctual)),
        'in_full_delivery_pct', 100 * avg(int(qty_shipped = qty_ordered)),
        'backorder_rate_pct', 100 * avg(int(qty_shipped = 0)),
        'n_order_lines', double(count(*))) AS by_name
    FROM valid_lines
    UNION ALL
    SELECT map(
        'rft_pct', 100 * avg(if(b.right_first_time, 1, 0)),
        'batch_mfg_cycle_days', avg(b.made - b.batch_start_day),
        'batch_release_cycle_days', avg(b.released - b.made),
        'deviation_rate_per_100_batches', 100 * avg(if(b.deviation_count > 0, 1, 0)),
        'n_batches', double(count(*)))
    FROM valid_batches b
)
SELECT explode(by_name) AS (measure, value) FROM figures
