-- Current rows, accepted rows and flags, as common table expressions for the other statements.
{prefix}sent_orders AS (
    SELECT * REPLACE (if(isnan(promised_date_day), NULL, promised_date_day) AS promised_date_day)
    FROM raw_orders WHERE {arrived}
),
{prefix}sent_shipments AS (
    SELECT * REPLACE (
        if(isnan(ship_date_day), NULL, ship_date_day) AS ship_date_day,
        if(isnan(delivery_date_day), NULL, delivery_date_day) AS delivery_date_day)
    FROM raw_shipments WHERE {arrived}
),
{prefix}sent_batches AS (
    SELECT * REPLACE (
        if(isnan(batch_mfg_end_day), NULL, batch_mfg_end_day) AS batch_mfg_end_day,
        if(isnan(batch_release_day), NULL, batch_release_day) AS batch_release_day)
    FROM raw_batches WHERE {arrived}
),
{prefix}current_orders AS (
    SELECT * FROM {prefix}sent_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extract_day DESC,
        plant_id, product_id, customer_id, order_date_day, promised_date_day, qty_ordered) = 1
),
{prefix}current_shipments AS (
    SELECT * FROM {prefix}sent_shipments
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extract_day DESC,
        ship_date_day, delivery_date_day, qty_shipped) = 1
),
{prefix}current_links AS (
    SELECT * FROM raw_order_batch_link WHERE {arrived}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extract_day DESC, batch_id) = 1
),
{prefix}current_batches AS (
    SELECT * FROM {prefix}sent_batches
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY extract_day DESC,
        plant_id, product_id, batch_start_day, batch_mfg_end_day, batch_release_day,
        qc_result, deviation_count, right_first_time) = 1
),
{prefix}current_customers AS (
    SELECT customer_id, region, business_unit FROM raw_customers WHERE {arrived}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extract_day DESC, region, business_unit) = 1
),
{prefix}batches AS (
    SELECT * EXCLUDE (extract_day),
        batch_mfg_end_day - batch_start_day AS batch_mfg_cycle_days,
        batch_release_day - batch_mfg_end_day AS batch_release_cycle_days,
        floor(batch_start_day / 30)::INT AS month_index,
        coalesce(deviation_count > 0, false) AS deviation_flag
    FROM {prefix}current_batches
    WHERE plant_id IN (SELECT plant_id FROM ref_plants) AND product_id IN (SELECT product_id FROM ref_products)
),
{prefix}lines AS (
    SELECT o.order_id, o.plant_id, o.product_id, o.customer_id, l.batch_id,
        o.order_date_day, o.promised_date_day, o.qty_ordered,
        s.ship_date_day, s.delivery_date_day, s.qty_shipped,
        floor(o.order_date_day / 30)::INT AS month_index,
        c.business_unit,
        s.qty_shipped > 0 AS shipped,
        coalesce(shipped AND s.delivery_date_day <= o.promised_date_day, false) AS on_time_delivery,
        s.qty_shipped = o.qty_ordered AS in_full_delivery,
        on_time_delivery AND in_full_delivery AS otif,
        s.qty_shipped = 0 AS backorder
    FROM {prefix}current_orders o
    JOIN {prefix}current_shipments s ON s.order_id = o.order_id
    JOIN {prefix}current_links l ON l.order_id = o.order_id
    JOIN {prefix}current_customers c ON c.customer_id = o.customer_id
    WHERE o.plant_id IN (SELECT plant_id FROM ref_plants)
      AND o.product_id IN (SELECT product_id FROM ref_products)
      AND l.batch_id IN (SELECT batch_id FROM {prefix}batches)
      AND o.qty_ordered > 0 AND s.qty_shipped BETWEEN 0 AND o.qty_ordered
)
