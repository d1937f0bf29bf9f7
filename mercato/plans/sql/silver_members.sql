-- Silver members: dates, gender, age band imputed from the channel median, tenure, active flag.
WITH t AS (
    SELECT member_id, CLEAN(registered_on) AS registered_on, CLEAN(city) AS city,
           CLEAN(gender) AS gender, CLEAN(age_band) AS age_band,
           CLEAN(preferred_channel) AS preferred_channel, CLEAN(is_active) AS is_active,
           CLEAN(last_purchase_on) AS last_purchase_on
    FROM loyalty_members
), m AS (
    SELECT *, (CASE age_band WHEN '18-25' THEN 21.5 WHEN '26-35' THEN 30.5 WHEN '36-45' THEN 40.5
                   WHEN '46-60' THEN 53.0 WHEN '+60' THEN 65.0 END)::DOUBLE AS midpoint
    FROM t
), ch AS (
    SELECT preferred_channel, median(midpoint) AS channel_median
    FROM m WHERE preferred_channel IS NOT NULL AND midpoint IS NOT NULL GROUP BY 1
), g AS (
    SELECT median(midpoint) AS overall, max(PDATE(last_purchase_on)) AS anchor FROM m
), x AS (
    SELECT m.*, COALESCE(m.midpoint, ch.channel_median, g.overall) AS imputed, g.anchor,
           PDATE(m.registered_on) AS reg
    FROM m LEFT JOIN ch ON m.preferred_channel = ch.preferred_channel CROSS JOIN g
)
SELECT member_id, reg AS registered_on, city,
       CASE WHEN upper(gender) IN ('M', 'F') THEN upper(gender) ELSE 'No informado' END AS gender,
       CASE WHEN imputed IS NULL THEN 'No informado' WHEN imputed <= 25 THEN '18-25'
            WHEN imputed <= 35 THEN '26-35' WHEN imputed <= 45 THEN '36-45'
            WHEN imputed <= 60 THEN '46-60' ELSE '+60' END AS age_band,
       preferred_channel, FLAG(is_active) AS is_active, PDATE(last_purchase_on) AS last_purchase_on,
       CASE WHEN reg IS NULL OR anchor IS NULL THEN NULL
            ELSE greatest(date_diff('day', reg, anchor), 0) END::BIGINT AS tenure_days
FROM x
