-- Per raw numeric text column: parsed values, values defaulted to zero, negatives.
SELECT 'supplier_master' AS table_name, 'lead_time_days' AS column_name, count(*)::BIGINT AS rows,
       count(DEC(v))::BIGINT AS parsed, (count(*) - count(DEC(v)))::BIGINT AS defaulted,
       count(*) FILTER (WHERE DEC(v) < 0)::BIGINT AS negative
FROM (SELECT CLEAN(lead_time_days) AS v FROM supplier_master)
UNION ALL
SELECT 'supplier_master' AS table_name, 'quality_rating' AS column_name, count(*)::BIGINT AS rows,
       count(DEC(v))::BIGINT AS parsed, (count(*) - count(DEC(v)))::BIGINT AS defaulted,
       count(*) FILTER (WHERE DEC(v) < 0)::BIGINT AS negative
FROM (SELECT CLEAN(quality_rating) AS v FROM supplier_master)
UNION ALL
SELECT 'product_master' AS table_name, 'list_price' AS column_name, count(*)::BIGINT AS rows,
       count(DEC(v))::BIGINT AS parsed, (count(*) - count(DEC(v)))::BIGINT AS defaulted,
       count(*) FILTER (WHERE DEC(v) < 0)::BIGINT AS negative
FROM (SELECT CLEAN(list_price) AS v FROM product_master)
UNION ALL
SELECT 'product_master' AS table_name, 'weight_kg' AS column_name, count(*)::BIGINT AS rows,
       count(DEC(v))::BIGINT AS parsed, (count(*) - count(DEC(v)))::BIGINT AS defaulted,
       count(*) FILTER (WHERE DEC(v) < 0)::BIGINT AS negative
FROM (SELECT CLEAN(weight_kg) AS v FROM product_master)
UNION ALL
SELECT 'pos_transactions' AS table_name, 'quantity' AS column_name, count(*)::BIGINT AS rows,
       count(DEC(v))::BIGINT AS parsed, (count(*) - count(DEC(v)))::BIGINT AS defaulted,
       count(*) FILTER (WHERE DEC(v) < 0)::BIGINT AS negative
FROM (SELECT CLEAN(quantity) AS v FROM pos_transactions)
UNION ALL
SELECT 'pos_transactions' AS table_name, 'unit_price' AS column_name, count(*)::BIGINT AS rows,
       count(DEC(v))::BIGINT AS parsed, (count(*) - count(DEC(v)))::BIGINT AS defaulted,
       count(*) FILTER (WHERE DEC(v) < 0)::BIGINT AS negative
FROM (SELECT CLEAN(unit_price) AS v FROM pos_transactions)
UNION ALL
SELECT 'pos_transactions' AS table_name, 'discount' AS column_name, count(*)::BIGINT AS rows,
       count(DEC(v))::BIGINT AS parsed, (count(*) - count(DEC(v)))::BIGINT AS defaulted,
       count(*) FILTER (WHERE DEC(v) < 0)::BIGINT AS negative
FROM (SELECT CLEAN(discount) AS v FROM pos_transactions)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'on_hand' AS column_name, count(*)::BIGINT AS rows,
       count(DEC(v))::BIGINT AS parsed, (count(*) - count(DEC(v)))::BIGINT AS defaulted,
       count(*) FILTER (WHERE DEC(v) < 0)::BIGINT AS negative
FROM (SELECT CLEAN(on_hand) AS v FROM stock_snapshots)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'in_transit' AS column_name, count(*)::BIGINT AS rows,
       count(DEC(v))::BIGINT AS parsed, (count(*) - count(DEC(v)))::BIGINT AS defaulted,
       count(*) FILTER (WHERE DEC(v) < 0)::BIGINT AS negative
FROM (SELECT CLEAN(in_transit) AS v FROM stock_snapshots)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'reserved' AS column_name, count(*)::BIGINT AS rows,
       count(DEC(v))::BIGINT AS parsed, (count(*) - count(DEC(v)))::BIGINT AS defaulted,
       count(*) FILTER (WHERE DEC(v) < 0)::BIGINT AS negative
FROM (SELECT CLEAN(reserved) AS v FROM stock_snapshots)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'min_stock' AS column_name, count(*)::BIGINT AS rows,
       count(DEC(v))::BIGINT AS parsed, (count(*) - count(DEC(v)))::BIGINT AS defaulted,
       count(*) FILTER (WHERE DEC(v) < 0)::BIGINT AS negative
FROM (SELECT CLEAN(min_stock) AS v FROM stock_snapshots)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'max_stock' AS column_name, count(*)::BIGINT AS rows,
       count(DEC(v))::BIGINT AS parsed, (count(*) - count(DEC(v)))::BIGINT AS defaulted,
       count(*) FILTER (WHERE DEC(v) < 0)::BIGINT AS negative
FROM (SELECT CLEAN(max_stock) AS v FROM stock_snapshots)
UNION ALL
SELECT 'product_returns' AS table_name, 'returned_quantity' AS column_name, count(*)::BIGINT AS rows,
       count(DEC(v))::BIGINT AS parsed, (count(*) - count(DEC(v)))::BIGINT AS defaulted,
       count(*) FILTER (WHERE DEC(v) < 0)::BIGINT AS negative
FROM (SELECT CLEAN(returned_quantity) AS v FROM product_returns)
UNION ALL
SELECT 'product_returns' AS table_name, 'refund' AS column_name, count(*)::BIGINT AS rows,
       count(DEC(v))::BIGINT AS parsed, (count(*) - count(DEC(v)))::BIGINT AS defaulted,
       count(*) FILTER (WHERE DEC(v) < 0)::BIGINT AS negative
FROM (SELECT CLEAN(refund) AS v FROM product_returns)
