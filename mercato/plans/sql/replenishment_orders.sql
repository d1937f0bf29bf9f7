-- Stock carried over the supplier's lead time, against the minimum of each product and store.
WITH k AS (
    SELECT *, on_hand + in_transit - reserved AS available FROM stock WHERE snapshot_date IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, store_id
        ORDER BY snapshot_date DESC, snapshot_id DESC, available, min_stock, max_stock) AS place
    FROM k
), d AS (
    SELECT r.product_id, r.store_id, p.supplier_id, r.available, r.min_stock, r.max_stock,
           greatest(coalesce(p.lead_time_days, 0), 0) AS lead_time_days, coalesce(c.total_units, 0) AS total_units
    FROM r JOIN dim_products p ON r.product_id = p.product_id
    LEFT JOIN average_consumption_14d c ON c.product_id = r.product_id AND c.store_id = r.store_id
    WHERE r.place = 1 AND r.store_id IN (SELECT store_id FROM dim_stores)
), o AS (
    SELECT * EXCLUDE total_units, ((total_units * lead_time_days) // 14
        + CASE WHEN (total_units * lead_time_days) % 14 > 0 THEN 1 ELSE 0 END)::BIGINT AS lead_demand
    FROM d
)
SELECT *, (max_stock - available + lead_demand)::BIGINT AS order_quantity FROM o
WHERE available - lead_demand < min_stock AND max_stock - available + lead_demand > 0
