-- Every raw store type code with its display label and store count.
WITH g AS (SELECT store_type AS raw_store_type, count(*)::BIGINT AS stores FROM store_master GROUP BY 1),
c AS (SELECT *, CLEAN(raw_store_type) AS code FROM g)
SELECT raw_store_type,
       CASE code WHEN 'hypermarket' THEN 'Hipermercado' WHEN 'supermarket' THEN 'Supermercado'
            WHEN 'convenience_store' THEN 'Tienda de conveniencia' WHEN 'ecommerce' THEN 'E-commerce'
            ELSE 'No clasificado' END AS store_type,
       stores
FROM c
