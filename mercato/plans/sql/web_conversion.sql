-- Daily sessions by gaps of more than 30 minutes, their visitors and purchases.
WITH e AS (
    SELECT user_id, ts, coalesce(event_type = 'purchase', false) AS bought,
           lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before
    FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
), n AS (
    SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session
    FROM e
), s AS (
    SELECT user_id, min(ts)::DATE AS visit_date, bool_or(bought) AS bought FROM n GROUP BY user_id, session
)
SELECT visit_date, count(*) AS sessions, count(DISTINCT user_id) AS visitors,
       count(*) FILTER (bought) AS converted, (count(*) FILTER (bought))::DOUBLE / count(*) AS conversion_rate
FROM s GROUP BY visit_date
