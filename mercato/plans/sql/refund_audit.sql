-- Approved returns per sale against the greatest quantity and net among the sale's lines.
WITH r AS (
    SELECT sale_id, return_id, max(returned_quantity) AS units, max(refund) AS refund, min(return_date) AS day
    FROM returns WHERE lower(return_status) = 'approved' GROUP BY sale_id, return_id
), t AS (
    SELECT sale_id, sum(units)::BIGINT AS returned_units, sum(refund)::DECIMAL(18, 2) AS refunded, min(day) AS day FROM r GROUP BY sale_id
), s AS (
    SELECT sale_id, max(quantity) AS sold_units, max(net) AS paid, min(sale_date) AS day FROM sales GROUP BY sale_id
)
SELECT t.sale_id, s.sold_units, s.paid, t.returned_units, t.refunded, s.sale_id IS NULL AS unknown_sale,
       coalesce(t.returned_units > s.sold_units, false) AS excess_units, coalesce(t.refunded > s.paid, false) AS excess_refund,
       coalesce(t.day < s.day, false) AS before_sale
FROM t LEFT JOIN s ON s.sale_id = t.sale_id
