-- Silver sales lines whose product or store is missing from the masters.
WITH f AS (
    SELECT s.sale_id, s.product_id, s.store_id,
           s.product_id IS NULL OR s.product_id NOT IN (SELECT product_id FROM product_master) AS no_product,
           s.store_id IS NULL OR s.store_id NOT IN (SELECT store_id FROM store_master) AS no_store
    FROM sales s
)
SELECT sale_id, product_id, store_id,
       CASE WHEN no_product AND no_store THEN 'both' WHEN no_product THEN 'product' ELSE 'store' END AS missing
FROM f WHERE no_product OR no_store
