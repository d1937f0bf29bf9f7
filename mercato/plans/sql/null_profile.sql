-- Null percentage of every column of every silver table.
SELECT 'suppliers' AS table_name, 'supplier_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE supplier_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'supplier_name' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE supplier_name IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'origin_country' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE origin_country IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'lead_time_days' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE lead_time_days IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'quality_rating' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE quality_rating IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM suppliers
UNION ALL
SELECT 'suppliers' AS table_name, 'is_active' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE is_active IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM suppliers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE product_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM products
UNION ALL
SELECT 'products' AS table_name, 'barcode' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE barcode IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE product_name IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE category IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM products
UNION ALL
SELECT 'products' AS table_name, 'subcategory' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE subcategory IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_line' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE product_line IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM products
UNION ALL
SELECT 'products' AS table_name, 'supplier_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE supplier_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM products
UNION ALL
SELECT 'products' AS table_name, 'list_price' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE list_price IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM products
UNION ALL
SELECT 'products' AS table_name, 'weight_kg' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE weight_kg IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM products
UNION ALL
SELECT 'products' AS table_name, 'unit' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE unit IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM products
UNION ALL
SELECT 'products' AS table_name, 'is_active' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE is_active IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM products
UNION ALL
SELECT 'products' AS table_name, 'listed_on' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE listed_on IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM products
UNION ALL
SELECT 'stores' AS table_name, 'store_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE store_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'store_name' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE store_name IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'store_type' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE store_type IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'city' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE city IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'country' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE country IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'distribution_zone' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE distribution_zone IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'floor_area_m2' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE floor_area_m2 IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'is_active' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE is_active IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stores
UNION ALL
SELECT 'stores' AS table_name, 'opened_on' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE opened_on IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stores
UNION ALL
SELECT 'members' AS table_name, 'member_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE member_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM members
UNION ALL
SELECT 'members' AS table_name, 'registered_on' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE registered_on IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM members
UNION ALL
SELECT 'members' AS table_name, 'city' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE city IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM members
UNION ALL
SELECT 'members' AS table_name, 'gender' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE gender IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM members
UNION ALL
SELECT 'members' AS table_name, 'age_band' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE age_band IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM members
UNION ALL
SELECT 'members' AS table_name, 'preferred_channel' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE preferred_channel IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM members
UNION ALL
SELECT 'members' AS table_name, 'is_active' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE is_active IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM members
UNION ALL
SELECT 'members' AS table_name, 'last_purchase_on' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE last_purchase_on IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM members
UNION ALL
SELECT 'members' AS table_name, 'tenure_days' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE tenure_days IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM members
UNION ALL
SELECT 'sales' AS table_name, 'sale_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE sale_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM sales
UNION ALL
SELECT 'sales' AS table_name, 'member_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE member_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM sales
UNION ALL
SELECT 'sales' AS table_name, 'store_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE store_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM sales
UNION ALL
SELECT 'sales' AS table_name, 'product_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE product_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM sales
UNION ALL
SELECT 'sales' AS table_name, 'sale_date' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE sale_date IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM sales
UNION ALL
SELECT 'sales' AS table_name, 'sale_time' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE sale_time IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM sales
UNION ALL
SELECT 'sales' AS table_name, 'quantity' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE quantity IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM sales
UNION ALL
SELECT 'sales' AS table_name, 'unit_price' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE unit_price IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM sales
UNION ALL
SELECT 'sales' AS table_name, 'discount' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE discount IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM sales
UNION ALL
SELECT 'sales' AS table_name, 'gross' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE gross IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM sales
UNION ALL
SELECT 'sales' AS table_name, 'net' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE net IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM sales
UNION ALL
SELECT 'sales' AS table_name, 'has_discount' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE has_discount IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM sales
UNION ALL
SELECT 'sales' AS table_name, 'payment_type' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE payment_type IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM sales
UNION ALL
SELECT 'sales' AS table_name, 'channel' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE channel IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM sales
UNION ALL
SELECT 'stock' AS table_name, 'snapshot_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE snapshot_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stock
UNION ALL
SELECT 'stock' AS table_name, 'product_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE product_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stock
UNION ALL
SELECT 'stock' AS table_name, 'store_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE store_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stock
UNION ALL
SELECT 'stock' AS table_name, 'snapshot_date' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE snapshot_date IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stock
UNION ALL
SELECT 'stock' AS table_name, 'on_hand' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE on_hand IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stock
UNION ALL
SELECT 'stock' AS table_name, 'in_transit' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE in_transit IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stock
UNION ALL
SELECT 'stock' AS table_name, 'reserved' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE reserved IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stock
UNION ALL
SELECT 'stock' AS table_name, 'min_stock' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE min_stock IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stock
UNION ALL
SELECT 'stock' AS table_name, 'max_stock' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE max_stock IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM stock
UNION ALL
SELECT 'returns' AS table_name, 'return_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE return_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM returns
UNION ALL
SELECT 'returns' AS table_name, 'sale_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE sale_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM returns
UNION ALL
SELECT 'returns' AS table_name, 'product_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE product_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM returns
UNION ALL
SELECT 'returns' AS table_name, 'store_id' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE store_id IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM returns
UNION ALL
SELECT 'returns' AS table_name, 'return_date' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE return_date IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM returns
UNION ALL
SELECT 'returns' AS table_name, 'returned_quantity' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE returned_quantity IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM returns
UNION ALL
SELECT 'returns' AS table_name, 'reason_code' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE reason_code IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM returns
UNION ALL
SELECT 'returns' AS table_name, 'reason' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE reason IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM returns
UNION ALL
SELECT 'returns' AS table_name, 'return_channel' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE return_channel IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM returns
UNION ALL
SELECT 'returns' AS table_name, 'return_status' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE return_status IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM returns
UNION ALL
SELECT 'returns' AS table_name, 'refund' AS column_name, CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count(*) FILTER (WHERE refund IS NULL) / count(*) ELSE 0.0 END::DOUBLE AS null_pct FROM returns
