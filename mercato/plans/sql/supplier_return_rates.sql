-- Per supplier of sold products: products, units sold, units returned and their ratio.
WITH p AS (
    SELECT r.product_id, r.sold_units, r.returned_units, d.supplier_id, d.supplier_name, d.origin_country
    FROM product_return_rates r LEFT JOIN dim_products d ON r.product_id = d.product_id
),
g AS (
    SELECT supplier_id, supplier_name, origin_country, count(*)::BIGINT AS products,
           sum(sold_units)::BIGINT AS sold_units, sum(returned_units)::BIGINT AS returned_units
    FROM p
    GROUP BY ALL
)
SELECT *, CASE WHEN sold_units > 0 THEN returned_units::DOUBLE / sold_units::DOUBLE ELSE 0 END::DOUBLE AS return_rate
FROM g
