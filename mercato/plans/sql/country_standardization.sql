-- Every raw country spelling of stores and suppliers with its title-cased form and zone.
WITH u AS (
    SELECT country AS raw_country, 1 AS s, 0 AS p FROM store_master
    UNION ALL
    SELECT origin_country, 0, 1 FROM supplier_master
), g AS (
    SELECT raw_country, sum(s)::BIGINT AS stores, sum(p)::BIGINT AS suppliers FROM u GROUP BY raw_country
), c AS (
    SELECT *, CLEAN(raw_country) AS cleaned FROM g
), t AS (
    SELECT *, TITLE(cleaned) AS country FROM c
)
SELECT raw_country, country,
       CASE country WHEN 'Colombia' THEN 'Bogotá DC' WHEN 'Mexico' THEN 'CDMX DC'
            WHEN 'Chile' THEN 'Santiago DC' WHEN 'Peru' THEN 'Andina DC' WHEN 'Ecuador' THEN 'Andina DC'
            ELSE 'Zona no clasificada' END AS distribution_zone,
       stores, suppliers
FROM t
