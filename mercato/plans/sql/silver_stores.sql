-- Silver stores: type label, title-cased country and its distribution zone, opening date.
WITH t AS (
    SELECT store_id, CLEAN(store_name) AS store_name, CLEAN(store_type) AS store_type,
           CLEAN(city) AS city, CLEAN(country) AS country, floor_area_m2,
           CLEAN(is_active) AS is_active, CLEAN(opened_on) AS opened_on
    FROM store_master
), c AS (
    SELECT *, TITLE(country) AS std_country FROM t
)
SELECT store_id, store_name,
       CASE store_type WHEN 'hypermarket' THEN 'Hipermercado' WHEN 'supermarket' THEN 'Supermercado'
            WHEN 'convenience_store' THEN 'Tienda de conveniencia' WHEN 'ecommerce' THEN 'E-commerce'
            ELSE 'No clasificado' END AS store_type,
       city, std_country AS country,
       CASE std_country WHEN 'Colombia' THEN 'Bogotá DC' WHEN 'Mexico' THEN 'CDMX DC'
            WHEN 'Chile' THEN 'Santiago DC' WHEN 'Peru' THEN 'Andina DC' WHEN 'Ecuador' THEN 'Andina DC'
            ELSE 'Zona no clasificada' END AS distribution_zone,
       floor_area_m2, FLAG(is_active) AS is_active, PDATE(opened_on) AS opened_on
FROM c
