-- Per trimmed preferred channel: members, known bands, median midpoint and imputed band.
WITH t AS (
    SELECT CLEAN(preferred_channel) AS preferred_channel, CLEAN(age_band) AS age_band FROM loyalty_members
), m AS (
    SELECT preferred_channel,
           (CASE age_band WHEN '18-25' THEN 21.5 WHEN '26-35' THEN 30.5 WHEN '36-45' THEN 40.5
                 WHEN '46-60' THEN 53.0 WHEN '+60' THEN 65.0 END)::DOUBLE AS midpoint
    FROM t
), g AS (
    SELECT preferred_channel, count(*)::BIGINT AS members, count(midpoint)::BIGINT AS known,
           CASE WHEN preferred_channel IS NOT NULL THEN median(midpoint) END AS median_midpoint
    FROM m GROUP BY preferred_channel
), o AS (SELECT median(midpoint) AS overall FROM m), x AS (
    SELECT g.*, COALESCE(median_midpoint, overall) AS v FROM g, o
)
SELECT preferred_channel, members, known, median_midpoint::DOUBLE AS median_midpoint,
       CASE WHEN v IS NULL THEN 'No informado' WHEN v <= 25 THEN '18-25' WHEN v <= 35 THEN '26-35'
            WHEN v <= 45 THEN '36-45' WHEN v <= 60 THEN '46-60' ELSE '+60' END AS imputed_band
FROM x
