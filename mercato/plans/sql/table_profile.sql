-- Per silver table: rows, exact duplicates, rows with a null, conforming rows and percentage.
SELECT 'suppliers' AS table_name, r.n AS rows, (r.n - d.n)::BIGINT AS duplicate_rows, r.nulls AS rows_with_null,
       d.n AS conforming_rows, CASE WHEN r.n > 0 THEN 100.0::DOUBLE * d.n / r.n ELSE 0.0 END::DOUBLE AS conforming_pct
FROM (SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE supplier_id IS NULL OR supplier_name IS NULL OR origin_country IS NULL OR lead_time_days IS NULL OR quality_rating IS NULL OR is_active IS NULL)::BIGINT AS nulls FROM suppliers) r,
     (SELECT count(*)::BIGINT AS n FROM (SELECT DISTINCT * FROM suppliers)) d
UNION ALL
SELECT 'products' AS table_name, r.n AS rows, (r.n - d.n)::BIGINT AS duplicate_rows, r.nulls AS rows_with_null,
       d.n AS conforming_rows, CASE WHEN r.n > 0 THEN 100.0::DOUBLE * d.n / r.n ELSE 0.0 END::DOUBLE AS conforming_pct
FROM (SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE product_id IS NULL OR barcode IS NULL OR product_name IS NULL OR category IS NULL OR subcategory IS NULL OR product_line IS NULL OR supplier_id IS NULL OR list_price IS NULL OR weight_kg IS NULL OR unit IS NULL OR is_active IS NULL OR listed_on IS NULL)::BIGINT AS nulls FROM products) r,
     (SELECT count(*)::BIGINT AS n FROM (SELECT DISTINCT * FROM products)) d
UNION ALL
SELECT 'stores' AS table_name, r.n AS rows, (r.n - d.n)::BIGINT AS duplicate_rows, r.nulls AS rows_with_null,
       d.n AS conforming_rows, CASE WHEN r.n > 0 THEN 100.0::DOUBLE * d.n / r.n ELSE 0.0 END::DOUBLE AS conforming_pct
FROM (SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE store_id IS NULL OR store_name IS NULL OR store_type IS NULL OR city IS NULL OR country IS NULL OR distribution_zone IS NULL OR floor_area_m2 IS NULL OR is_active IS NULL OR opened_on IS NULL)::BIGINT AS nulls FROM stores) r,
     (SELECT count(*)::BIGINT AS n FROM (SELECT DISTINCT * FROM stores)) d
UNION ALL
SELECT 'members' AS table_name, r.n AS rows, (r.n - d.n)::BIGINT AS duplicate_rows, r.nulls AS rows_with_null,
       d.n AS conforming_rows, CASE WHEN r.n > 0 THEN 100.0::DOUBLE * d.n / r.n ELSE 0.0 END::DOUBLE AS conforming_pct
FROM (SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE member_id IS NULL OR registered_on IS NULL OR city IS NULL OR gender IS NULL OR age_band IS NULL OR preferred_channel IS NULL OR is_active IS NULL OR last_purchase_on IS NULL OR tenure_days IS NULL)::BIGINT AS nulls FROM members) r,
     (SELECT count(*)::BIGINT AS n FROM (SELECT DISTINCT * FROM members)) d
UNION ALL
SELECT 'sales' AS table_name, r.n AS rows, (r.n - d.n)::BIGINT AS duplicate_rows, r.nulls AS rows_with_null,
       d.n AS conforming_rows, CASE WHEN r.n > 0 THEN 100.0::DOUBLE * d.n / r.n ELSE 0.0 END::DOUBLE AS conforming_pct
FROM (SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE sale_id IS NULL OR member_id IS NULL OR store_id IS NULL OR product_id IS NULL OR sale_date IS NULL OR sale_time IS NULL OR quantity IS NULL OR unit_price IS NULL OR discount IS NULL OR gross IS NULL OR net IS NULL OR has_discount IS NULL OR payment_type IS NULL OR channel IS NULL)::BIGINT AS nulls FROM sales) r,
     (SELECT count(*)::BIGINT AS n FROM (SELECT DISTINCT * FROM sales)) d
UNION ALL
SELECT 'stock' AS table_name, r.n AS rows, (r.n - d.n)::BIGINT AS duplicate_rows, r.nulls AS rows_with_null,
       d.n AS conforming_rows, CASE WHEN r.n > 0 THEN 100.0::DOUBLE * d.n / r.n ELSE 0.0 END::DOUBLE AS conforming_pct
FROM (SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE snapshot_id IS NULL OR product_id IS NULL OR store_id IS NULL OR snapshot_date IS NULL OR on_hand IS NULL OR in_transit IS NULL OR reserved IS NULL OR min_stock IS NULL OR max_stock IS NULL)::BIGINT AS nulls FROM stock) r,
     (SELECT count(*)::BIGINT AS n FROM (SELECT DISTINCT * FROM stock)) d
UNION ALL
SELECT 'returns' AS table_name, r.n AS rows, (r.n - d.n)::BIGINT AS duplicate_rows, r.nulls AS rows_with_null,
       d.n AS conforming_rows, CASE WHEN r.n > 0 THEN 100.0::DOUBLE * d.n / r.n ELSE 0.0 END::DOUBLE AS conforming_pct
FROM (SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE return_id IS NULL OR sale_id IS NULL OR product_id IS NULL OR store_id IS NULL OR return_date IS NULL OR returned_quantity IS NULL OR reason_code IS NULL OR reason IS NULL OR return_channel IS NULL OR return_status IS NULL OR refund IS NULL)::BIGINT AS nulls FROM returns) r,
     (SELECT count(*)::BIGINT AS n FROM (SELECT DISTINCT * FROM returns)) d
