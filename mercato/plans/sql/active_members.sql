-- Identified members with a sale in the 180 days ending at the latest identified sale date.
WITH ident AS (SELECT * FROM fact_sales WHERE member_id <> 0),
a AS (SELECT max(sale_date) AS anchor FROM ident)
SELECT DISTINCT member_id FROM ident, a WHERE sale_date >= anchor - 180 AND sale_date <= anchor
