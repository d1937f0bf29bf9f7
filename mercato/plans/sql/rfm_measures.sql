-- Per identified member active in the 90-day window: last sale, transactions, spend, recency.
WITH ident AS (SELECT * FROM fact_sales WHERE member_id <> 0),
a AS (SELECT max(sale_date) AS anchor FROM ident)
SELECT member_id, max(sale_date) AS last_sale_date,
       date_diff('day', max(sale_date), any_value(anchor))::BIGINT AS recency_days,
       count(DISTINCT sale_id)::BIGINT AS frequency, sum(net)::DECIMAL(18, 2) AS monetary
FROM ident, a
WHERE sale_date >= anchor - 90 AND sale_date <= anchor
GROUP BY member_id
