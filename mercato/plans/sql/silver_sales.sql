-- Silver sales: parsed date and amounts, member resolved to a known member or 0, gross and net.
WITH t AS (
    SELECT sale_id, CLEAN(member_id) AS member_text, store_id, product_id, CLEAN(sale_date) AS sale_date,
           CLEAN(sale_time) AS sale_time, CLEAN(quantity) AS quantity, CLEAN(unit_price) AS unit_price,
           CLEAN(discount) AS discount, CLEAN(payment_type) AS payment_type, CLEAN(channel) AS channel
    FROM pos_transactions
), p AS (
    SELECT *, DEC(member_text) AS member_dec, WHOLE(quantity) AS qty, MONEY(unit_price) AS price,
           MONEY(discount) AS disc
    FROM t
), k AS (
    SELECT DISTINCT member_id FROM loyalty_members
), j AS (
    SELECT p.*, k.member_id AS known_member,
           TRY_CAST(p.qty * p.price AS DECIMAL(18, 2)) AS gross
    FROM p LEFT JOIN k
      ON p.member_dec = floor(p.member_dec) AND TRY_CAST(p.member_dec AS BIGINT) = k.member_id
)
SELECT sale_id, COALESCE(known_member, 0)::BIGINT AS member_id, store_id, product_id,
       PDATE(sale_date) AS sale_date, sale_time, qty AS quantity, price AS unit_price, disc AS discount,
       gross, TRY_CAST(greatest(gross - disc, 0) AS DECIMAL(18, 2)) AS net, disc > 0 AS has_discount,
       payment_type, channel
FROM j
