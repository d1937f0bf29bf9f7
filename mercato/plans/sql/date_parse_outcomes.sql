-- Per raw date column: parsed, missing and unparseable values, first and last date.
SELECT 'store_master' AS table_name, 'opened_on' AS column_name, count(*)::BIGINT AS rows,
       count(PDATE(v))::BIGINT AS parsed, count(*) FILTER (WHERE v IS NULL)::BIGINT AS missing,
       (count(*) - count(PDATE(v)) - count(*) FILTER (WHERE v IS NULL))::BIGINT AS unparseable,
       min(PDATE(v)) AS first_date, max(PDATE(v)) AS last_date
FROM (SELECT CLEAN(opened_on) AS v FROM store_master)
UNION ALL
SELECT 'product_master' AS table_name, 'listed_on' AS column_name, count(*)::BIGINT AS rows,
       count(PDATE(v))::BIGINT AS parsed, count(*) FILTER (WHERE v IS NULL)::BIGINT AS missing,
       (count(*) - count(PDATE(v)) - count(*) FILTER (WHERE v IS NULL))::BIGINT AS unparseable,
       min(PDATE(v)) AS first_date, max(PDATE(v)) AS last_date
FROM (SELECT CLEAN(listed_on) AS v FROM product_master)
UNION ALL
SELECT 'loyalty_members' AS table_name, 'registered_on' AS column_name, count(*)::BIGINT AS rows,
       count(PDATE(v))::BIGINT AS parsed, count(*) FILTER (WHERE v IS NULL)::BIGINT AS missing,
       (count(*) - count(PDATE(v)) - count(*) FILTER (WHERE v IS NULL))::BIGINT AS unparseable,
       min(PDATE(v)) AS first_date, max(PDATE(v)) AS last_date
FROM (SELECT CLEAN(registered_on) AS v FROM loyalty_members)
UNION ALL
SELECT 'loyalty_members' AS table_name, 'last_purchase_on' AS column_name, count(*)::BIGINT AS rows,
       count(PDATE(v))::BIGINT AS parsed, count(*) FILTER (WHERE v IS NULL)::BIGINT AS missing,
       (count(*) - count(PDATE(v)) - count(*) FILTER (WHERE v IS NULL))::BIGINT AS unparseable,
       min(PDATE(v)) AS first_date, max(PDATE(v)) AS last_date
FROM (SELECT CLEAN(last_purchase_on) AS v FROM loyalty_members)
UNION ALL
SELECT 'pos_transactions' AS table_name, 'sale_date' AS column_name, count(*)::BIGINT AS rows,
       count(PDATE(v))::BIGINT AS parsed, count(*) FILTER (WHERE v IS NULL)::BIGINT AS missing,
       (count(*) - count(PDATE(v)) - count(*) FILTER (WHERE v IS NULL))::BIGINT AS unparseable,
       min(PDATE(v)) AS first_date, max(PDATE(v)) AS last_date
FROM (SELECT CLEAN(sale_date) AS v FROM pos_transactions)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'snapshot_date' AS column_name, count(*)::BIGINT AS rows,
       count(PDATE(v))::BIGINT AS parsed, count(*) FILTER (WHERE v IS NULL)::BIGINT AS missing,
       (count(*) - count(PDATE(v)) - count(*) FILTER (WHERE v IS NULL))::BIGINT AS unparseable,
       min(PDATE(v)) AS first_date, max(PDATE(v)) AS last_date
FROM (SELECT CLEAN(snapshot_date) AS v FROM stock_snapshots)
UNION ALL
SELECT 'product_returns' AS table_name, 'return_date' AS column_name, count(*)::BIGINT AS rows,
       count(PDATE(v))::BIGINT AS parsed, count(*) FILTER (WHERE v IS NULL)::BIGINT AS missing,
       (count(*) - count(PDATE(v)) - count(*) FILTER (WHERE v IS NULL))::BIGINT AS unparseable,
       min(PDATE(v)) AS first_date, max(PDATE(v)) AS last_date
FROM (SELECT CLEAN(return_date) AS v FROM product_returns)
