-- Store dimension: the nine cleaned store attributes.
SELECT store_id, store_name, store_type, city, country, distribution_zone, floor_area_m2, is_active, opened_on
FROM stores
