-- Returns fact: each return with its sale line(s), product categories and all-time return rate.
WITH j AS (
    SELECT r.*, f.unit_price, f.net, f.channel, d.category, d.subcategory, d.product_line
    FROM returns r
    LEFT JOIN fact_sales f ON r.sale_id = f.sale_id
    LEFT JOIN dim_products d ON r.product_id = d.product_id
), sold AS (
    SELECT product_id, sum(quantity) AS sold FROM fact_sales GROUP BY 1
), ret AS (
    SELECT product_id, sum(returned_quantity) AS returned FROM j GROUP BY 1
)
SELECT j.return_id, j.sale_id, j.product_id, j.store_id, j.return_date, j.returned_quantity,
       j.reason_code, j.reason, j.return_channel, j.return_status, j.refund, j.unit_price, j.net,
       j.channel, j.category, j.subcategory, j.product_line,
       CASE WHEN sold.product_id IS NULL THEN NULL
            WHEN sold.sold > 0 THEN COALESCE(ret.returned, 0)::DOUBLE / sold.sold::DOUBLE
            ELSE 0 END::DOUBLE AS return_rate
FROM j
LEFT JOIN sold ON j.product_id = sold.product_id
LEFT JOIN ret ON j.product_id = ret.product_id
