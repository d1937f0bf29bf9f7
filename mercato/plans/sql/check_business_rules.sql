-- Six business rules on the gold tables; a null value fails its rule.
WITH v AS (
    SELECT 'anonymous_customer' AS check_name,
           CASE WHEN count(*) FILTER (WHERE member_id = 0) > 0 THEN 0 ELSE 1 END AS violations
    FROM dim_customers
    UNION ALL
    SELECT 'net_not_negative', count(*) FILTER (WHERE NOT COALESCE(net >= 0, FALSE)) FROM fact_sales
    UNION ALL
    SELECT 'coverage_present', count(*) FILTER (WHERE coverage_days IS NULL) FROM fact_inventory
    UNION ALL
    SELECT 'alert_needs_consumption',
           count(*) FILTER (WHERE NOT COALESCE(CASE WHEN stockout_alert THEN daily_consumption > 0
                                                    ELSE stockout_alert IS NOT NULL END, FALSE))
    FROM fact_inventory
    UNION ALL
    SELECT 'return_rate_not_negative', count(*) FILTER (WHERE NOT COALESCE(return_rate >= 0, FALSE)) FROM fact_returns
    UNION ALL
    SELECT 'rfm_scores_in_range',
           count(*) FILTER (WHERE NOT COALESCE(r_score BETWEEN 1 AND 5 AND f_score BETWEEN 1 AND 5
                                               AND m_score BETWEEN 1 AND 5, FALSE))
    FROM fact_rfm
)
SELECT check_name, CASE WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status, violations::BIGINT AS violations
FROM v
