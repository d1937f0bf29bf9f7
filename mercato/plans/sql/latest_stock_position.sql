-- Latest dated snapshot per product and store; ties go to the larger snapshot id.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, store_id
                                 ORDER BY snapshot_date DESC, snapshot_id DESC) AS rn
    FROM fact_inventory WHERE snapshot_date IS NOT NULL
)
SELECT product_id, store_id, snapshot_id, snapshot_date, on_hand, daily_consumption, coverage_days,
       stockout_alert
FROM r WHERE rn = 1
