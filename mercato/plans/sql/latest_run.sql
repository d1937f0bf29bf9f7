-- The most recently updated run; ties go to the run whose latest event has the larger id.
WITH last_event AS (
    SELECT run_id, arg_max(event_id, (event_ts, event_id)) AS last_event_id FROM run_events GROUP BY run_id
)
SELECT h.run_id, h.pipeline_status, h.started_at, h.finished_at, h.duration_seconds, h.records_processed,
       h.updated_at
FROM run_history h JOIN last_event l ON h.run_id = l.run_id
ORDER BY h.updated_at DESC, l.last_event_id DESC
LIMIT 1
