-- Runs per status and in total.
SELECT pipeline_status, count(*)::BIGINT AS runs FROM run_history GROUP BY 1
UNION ALL
SELECT 'all', count(*)::BIGINT FROM run_history
