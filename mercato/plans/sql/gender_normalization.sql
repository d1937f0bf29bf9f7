-- Every raw gender value with its standard value and member count.
WITH g AS (SELECT gender AS raw_gender, count(*)::BIGINT AS members FROM loyalty_members GROUP BY 1),
c AS (SELECT *, upper(CLEAN(raw_gender)) AS u FROM g)
SELECT raw_gender, CASE WHEN u IN ('M', 'F') THEN u ELSE 'No informado' END AS gender, members FROM c
