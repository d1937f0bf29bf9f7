-- Per sold product: units sold, units returned over the returns fact, and their ratio.
WITH sold AS (SELECT product_id, sum(quantity)::BIGINT AS sold_units FROM fact_sales GROUP BY 1),
ret AS (SELECT product_id, sum(returned_quantity)::BIGINT AS returned_units FROM fact_returns GROUP BY 1)
SELECT s.product_id, s.sold_units, COALESCE(r.returned_units, 0)::BIGINT AS returned_units,
       CASE WHEN s.sold_units > 0 THEN COALESCE(r.returned_units, 0)::DOUBLE / s.sold_units::DOUBLE
            ELSE 0 END::DOUBLE AS return_rate
FROM sold s LEFT JOIN ret r ON s.product_id = r.product_id
