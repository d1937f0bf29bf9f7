-- Snapshots and stock-out alerts per store with the store's country and zone.
WITH s AS (
    SELECT store_id, count(*)::BIGINT AS snapshots, count(*) FILTER (WHERE stockout_alert)::BIGINT AS alerts
    FROM fact_inventory GROUP BY store_id
)
SELECT s.store_id, d.country, d.distribution_zone, s.snapshots, s.alerts
FROM s LEFT JOIN dim_stores d ON s.store_id = d.store_id
