-- Top ten products by net sales within each category, ties by ascending product id.
WITH t AS (
    SELECT p.category, f.product_id, p.product_name, sum(f.net)::DECIMAL(18, 2) AS net_sales,
           sum(f.quantity)::BIGINT AS units, count(DISTINCT f.sale_id)::BIGINT AS transactions
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id
    WHERE p.category IS NOT NULL AND p.product_name IS NOT NULL
    GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY net_sales DESC, product_id) AS category_rank
    FROM t
)
SELECT category, category_rank::INT AS category_rank, product_id, product_name, net_sales, units, transactions
FROM r WHERE category_rank <= 10
