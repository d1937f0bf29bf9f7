-- RFM table: quintile scores from unique ranks (ties by member id) and the segment.
WITH r AS (
    SELECT *,
           row_number() OVER (ORDER BY recency_days DESC, member_id) AS rr,
           row_number() OVER (ORDER BY frequency, member_id) AS fr,
           row_number() OVER (ORDER BY monetary, member_id) AS mr,
           count(*) OVER () AS n
    FROM rfm_measures
), s AS (
    SELECT *,
           (CASE WHEN n = 1 THEN 3 ELSE greatest(1, (5 * (rr - 1) + n - 2) // (n - 1)) END)::INT AS r_score,
           (CASE WHEN n = 1 THEN 3 ELSE greatest(1, (5 * (fr - 1) + n - 2) // (n - 1)) END)::INT AS f_score,
           (CASE WHEN n = 1 THEN 3 ELSE greatest(1, (5 * (mr - 1) + n - 2) // (n - 1)) END)::INT AS m_score
    FROM r
)
SELECT member_id, last_sale_date, recency_days, frequency, monetary, r_score, f_score, m_score,
       'R' || r_score || '-F' || f_score || '-M' || m_score AS rfm_code,
       CASE WHEN 'R' || r_score || '-F' || f_score || '-M' || m_score
                 IN ('R5-F5-M5', 'R5-F4-M5', 'R4-F5-M5', 'R5-F5-M4') THEN 'Champions'
            ELSE 'Segmento regular' END AS segment
FROM s
