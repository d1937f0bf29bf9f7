-- Inventory fact: every snapshot with consumption, coverage, gap to minimum and stock-out alert.
WITH c AS (
    SELECT s.*, COALESCE(a.daily_consumption, 0) AS daily
    FROM stock s LEFT JOIN average_consumption_14d a
      ON s.product_id = a.product_id AND s.store_id = a.store_id
), v AS (
    SELECT *, CASE WHEN daily > 0 THEN on_hand::DOUBLE / daily ELSE 'inf'::DOUBLE END AS coverage
    FROM c
)
SELECT snapshot_id, product_id, store_id, snapshot_date, on_hand, in_transit, reserved, min_stock,
       max_stock, daily AS daily_consumption, coverage AS coverage_days,
       on_hand - min_stock AS gap_to_min, coverage < 7 AND daily > 0 AS stockout_alert
FROM v
