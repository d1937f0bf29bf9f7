-- Members and 90-day spend per RFM code present, with its segment.
SELECT rfm_code, segment, count(*)::BIGINT AS members, sum(monetary)::DECIMAL(18, 2) AS monetary
FROM fact_rfm GROUP BY rfm_code, segment
