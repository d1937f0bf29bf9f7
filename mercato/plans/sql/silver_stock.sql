-- Silver stock: snapshot date and five quantities, numeric and floored at zero.
WITH t AS (
    SELECT snapshot_id, product_id, store_id, CLEAN(snapshot_date) AS snapshot_date,
           CLEAN(on_hand) AS on_hand, CLEAN(in_transit) AS in_transit, CLEAN(reserved) AS reserved,
           CLEAN(min_stock) AS min_stock, CLEAN(max_stock) AS max_stock
    FROM stock_snapshots
)
SELECT snapshot_id, product_id, store_id, PDATE(snapshot_date) AS snapshot_date,
       greatest(WHOLE(on_hand), 0) AS on_hand, greatest(WHOLE(in_transit), 0) AS in_transit,
       greatest(WHOLE(reserved), 0) AS reserved, greatest(WHOLE(min_stock), 0) AS min_stock,
       greatest(WHOLE(max_stock), 0) AS max_stock
FROM t
