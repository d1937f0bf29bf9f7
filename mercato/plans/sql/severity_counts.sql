-- Error-table rows per severity: each rule that fires is one row; no rule firing gives one info row.
WITH e AS (
    SELECT 'high' AS severity, count(*) FILTER (WHERE net < 0) AS n FROM fact_sales
    UNION ALL SELECT 'medium', count(*) FILTER (WHERE member_id IS NULL) FROM fact_sales
    UNION ALL SELECT 'high', count(*) FILTER (WHERE coverage_days < 0) FROM fact_inventory
    UNION ALL SELECT 'high', count(*) FILTER (WHERE return_rate < 0 OR return_rate > 1) FROM fact_returns
), fired AS (
    SELECT severity FROM e WHERE n > 0
), rows AS (
    SELECT severity FROM fired
    UNION ALL
    SELECT 'info' WHERE NOT EXISTS (SELECT 1 FROM fired)
)
SELECT severity, count(*)::BIGINT AS errors FROM rows GROUP BY severity
