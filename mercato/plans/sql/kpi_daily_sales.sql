-- Daily KPIs by date, country, channel and category, against the same group seven days earlier.
WITH l AS (
    SELECT f.*, s.country, p.category
    FROM fact_sales f
    LEFT JOIN dim_stores s ON f.store_id = s.store_id
    LEFT JOIN dim_products p ON f.product_id = p.product_id
), d AS (
    SELECT sale_date, country, channel, category,
           sum(net)::DECIMAL(18, 2) AS net_sales, sum(quantity)::BIGINT AS units,
           count(DISTINCT sale_id)::BIGINT AS transactions,
           sum(discount)::DECIMAL(18, 2) AS discount_total, sum(gross)::DECIMAL(18, 2) AS gross
    FROM l
    WHERE sale_date IS NOT NULL AND country IS NOT NULL AND channel IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT d.sale_date, d.country, d.channel, d.category, d.net_sales, d.units, d.transactions,
       d.discount_total, d.gross,
       d.net_sales::DOUBLE / d.transactions AS avg_ticket,
       CASE WHEN d.gross > 0 THEN d.discount_total::DOUBLE / d.gross::DOUBLE ELSE 0 END::DOUBLE AS discount_rate,
       COALESCE(p.net_sales, 0)::DECIMAL(18, 2) AS prior_week_net,
       CASE WHEN COALESCE(p.net_sales, 0) > 0
            THEN (d.net_sales - p.net_sales)::DOUBLE / p.net_sales::DOUBLE ELSE 0 END::DOUBLE AS week_change
FROM d LEFT JOIN d p
  ON p.country = d.country AND p.channel = d.channel AND p.category = d.category
 AND p.sale_date + 7 = d.sale_date
