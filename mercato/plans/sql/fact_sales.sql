-- Sales fact: silver sales lines whose product and store are known.
SELECT * FROM sales
WHERE product_id IN (SELECT product_id FROM product_master)
  AND store_id IN (SELECT store_id FROM store_master)
