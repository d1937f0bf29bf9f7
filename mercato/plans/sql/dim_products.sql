-- Product dimension: supplier attributes, margin rate by category and margin value.
SELECT p.product_id, p.barcode, p.product_name, p.category, p.subcategory, p.product_line,
       p.supplier_id, s.supplier_name, s.origin_country, s.lead_time_days, s.quality_rating,
       p.list_price,
       (CASE p.category WHEN 'Alimentos y bebidas' THEN 0.18 WHEN 'Cuidado personal e higiene' THEN 0.25
             WHEN 'Hogar y limpieza' THEN 0.22 WHEN 'Electronica y tecnologia' THEN 0.15
             WHEN 'Ropa y calzado basico' THEN 0.35 WHEN 'Bebes y maternidad' THEN 0.20
             ELSE 0.20 END)::DOUBLE AS margin_rate,
       p.list_price::DOUBLE * margin_rate AS margin_value,
       p.weight_kg, p.unit, p.is_active, p.listed_on
FROM products p LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id
