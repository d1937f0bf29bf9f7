-- Net sales, units and gross per year, month and country from the daily KPIs.
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month, country,
       sum(net_sales)::DECIMAL(18, 2) AS net_sales, sum(units)::BIGINT AS units,
       sum(gross)::DECIMAL(18, 2) AS gross
FROM kpi_daily_sales GROUP BY ALL
