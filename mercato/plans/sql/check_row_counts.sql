-- Six gold table sizes against the source volumes they were loaded from.
SELECT 'dim_products' AS table_name, (SELECT count(*) FROM dim_products)::BIGINT AS row_count, ((SELECT count(*) FROM product_master) + 0)::BIGINT AS expected,
       CASE WHEN (SELECT count(*) FROM dim_products) = (SELECT count(*) FROM product_master) + 0 THEN 'PASS' ELSE 'FAIL' END AS status
UNION ALL
SELECT 'dim_stores' AS table_name, (SELECT count(*) FROM dim_stores)::BIGINT AS row_count, ((SELECT count(*) FROM store_master) + 0)::BIGINT AS expected,
       CASE WHEN (SELECT count(*) FROM dim_stores) = (SELECT count(*) FROM store_master) + 0 THEN 'PASS' ELSE 'FAIL' END AS status
UNION ALL
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers)::BIGINT AS row_count, ((SELECT count(*) FROM loyalty_members) + 1)::BIGINT AS expected,
       CASE WHEN (SELECT count(*) FROM dim_customers) = (SELECT count(*) FROM loyalty_members) + 1 THEN 'PASS' ELSE 'FAIL' END AS status
UNION ALL
SELECT 'fact_sales' AS table_name, (SELECT count(*) FROM fact_sales)::BIGINT AS row_count, ((SELECT count(*) FROM pos_transactions) + 0)::BIGINT AS expected,
       CASE WHEN (SELECT count(*) FROM fact_sales) = (SELECT count(*) FROM pos_transactions) + 0 THEN 'PASS' ELSE 'FAIL' END AS status
UNION ALL
SELECT 'fact_inventory' AS table_name, (SELECT count(*) FROM fact_inventory)::BIGINT AS row_count, ((SELECT count(*) FROM stock_snapshots) + 0)::BIGINT AS expected,
       CASE WHEN (SELECT count(*) FROM fact_inventory) = (SELECT count(*) FROM stock_snapshots) + 0 THEN 'PASS' ELSE 'FAIL' END AS status
UNION ALL
SELECT 'fact_returns' AS table_name, (SELECT count(*) FROM fact_returns)::BIGINT AS row_count, ((SELECT count(*) FROM product_returns) + 0)::BIGINT AS expected,
       CASE WHEN (SELECT count(*) FROM fact_returns) = (SELECT count(*) FROM product_returns) + 0 THEN 'PASS' ELSE 'FAIL' END AS status
