-- Units per product and store over the 14 days ending at the latest sale date, divided by 14.
WITH a AS (SELECT max(sale_date) AS anchor FROM fact_sales)
SELECT product_id, store_id, sum(quantity)::BIGINT AS total_units,
       sum(quantity)::DOUBLE / 14 AS daily_consumption
FROM fact_sales, a
WHERE sale_date > anchor - 14 AND sale_date <= anchor
GROUP BY product_id, store_id
