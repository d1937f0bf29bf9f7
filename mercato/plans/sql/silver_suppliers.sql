-- Silver suppliers: trimmed text, title-cased country, numeric lead time and rating, active flag.
WITH t AS (
    SELECT supplier_id, CLEAN(supplier_name) AS supplier_name, CLEAN(origin_country) AS origin_country,
           CLEAN(lead_time_days) AS lead_time_days, CLEAN(quality_rating) AS quality_rating,
           CLEAN(is_active) AS is_active
    FROM supplier_master
)
SELECT supplier_id, supplier_name, TITLE(origin_country) AS origin_country,
       WHOLE(lead_time_days) AS lead_time_days, DBL(quality_rating) AS quality_rating,
       FLAG(is_active) AS is_active
FROM t
