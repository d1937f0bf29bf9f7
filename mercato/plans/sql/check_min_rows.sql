-- Row count of each raw table against a minimum of one row.
SELECT 'supplier_master' AS table_name, count(*)::BIGINT AS row_count, 1::BIGINT AS minimum, CASE WHEN count(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status FROM supplier_master
UNION ALL
SELECT 'product_master' AS table_name, count(*)::BIGINT AS row_count, 1::BIGINT AS minimum, CASE WHEN count(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status FROM product_master
UNION ALL
SELECT 'store_master' AS table_name, count(*)::BIGINT AS row_count, 1::BIGINT AS minimum, CASE WHEN count(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status FROM store_master
UNION ALL
SELECT 'loyalty_members' AS table_name, count(*)::BIGINT AS row_count, 1::BIGINT AS minimum, CASE WHEN count(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status FROM loyalty_members
UNION ALL
SELECT 'pos_transactions' AS table_name, count(*)::BIGINT AS row_count, 1::BIGINT AS minimum, CASE WHEN count(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status FROM pos_transactions
UNION ALL
SELECT 'stock_snapshots' AS table_name, count(*)::BIGINT AS row_count, 1::BIGINT AS minimum, CASE WHEN count(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status FROM stock_snapshots
UNION ALL
SELECT 'product_returns' AS table_name, count(*)::BIGINT AS row_count, 1::BIGINT AS minimum, CASE WHEN count(*) >= 1 THEN 'PASS' ELSE 'FAIL' END AS status FROM product_returns
