-- Silver products: trimmed text, listing date, numeric price and weight, active flag.
WITH t AS (
    SELECT product_id, CLEAN(barcode) AS barcode, CLEAN(product_name) AS product_name,
           CLEAN(category) AS category, CLEAN(subcategory) AS subcategory,
           CLEAN(product_line) AS product_line, supplier_id, CLEAN(list_price) AS list_price,
           CLEAN(weight_kg) AS weight_kg, CLEAN(unit) AS unit, CLEAN(is_active) AS is_active,
           CLEAN(listed_on) AS listed_on
    FROM product_master
)
SELECT product_id, barcode, product_name, category, subcategory, product_line, supplier_id,
       MONEY(list_price) AS list_price, DBL(weight_kg) AS weight_kg, unit,
       FLAG(is_active) AS is_active, PDATE(listed_on) AS listed_on
FROM t
