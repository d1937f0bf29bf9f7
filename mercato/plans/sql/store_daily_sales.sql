-- Daily net sales, units and distinct transactions per store and channel, with store attributes.
WITH d AS (
    SELECT sale_date, store_id, channel, sum(net)::DECIMAL(18, 2) AS net_sales, sum(quantity)::BIGINT AS units,
           count(DISTINCT sale_id)::BIGINT AS transactions
    FROM fact_sales
    WHERE sale_date IS NOT NULL AND channel IS NOT NULL
    GROUP BY ALL
)
SELECT d.sale_date, d.store_id, s.store_name, s.country, s.distribution_zone, d.channel, d.net_sales, d.units,
       d.transactions
FROM d LEFT JOIN dim_stores s ON d.store_id = s.store_id
