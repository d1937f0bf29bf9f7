-- One record per offending raw sales line and rule: repeats, invalid customer, date, negative net.
WITH numbered AS (
    SELECT sale_id, row_number() OVER (PARTITION BY sale_id, member_id, store_id, product_id, sale_date, sale_time,
                                       quantity, unit_price, discount, payment_type, channel) AS copy
    FROM pos_transactions
), t AS (
    SELECT sale_id, CLEAN(member_id) AS member_text, CLEAN(sale_date) AS sale_date, CLEAN(quantity) AS quantity,
           CLEAN(unit_price) AS unit_price, CLEAN(discount) AS discount
    FROM pos_transactions
), p AS (
    SELECT sale_id, member_text, DEC(member_text) AS member_dec, PDATE(sale_date) AS d,
           WHOLE(quantity) * MONEY(unit_price) - MONEY(discount) AS raw_net
    FROM t
), k AS (SELECT DISTINCT member_id FROM loyalty_members), j AS (
    SELECT p.*, k.member_id AS known FROM p LEFT JOIN k
      ON p.member_dec = floor(p.member_dec) AND TRY_CAST(p.member_dec AS BIGINT) = k.member_id
)
SELECT sale_id AS record_id, 'DUPLICATED_TRANSACTION' AS error_type, 'Silver' AS layer,
       'pos_transactions' AS table_name, 'exact repeat of an earlier sales line' AS description
FROM numbered WHERE copy > 1
UNION ALL
SELECT sale_id, 'INVALID_CUSTOMER', 'Silver', 'pos_transactions', 'member id names no loyalty member'
FROM j WHERE member_text IS NOT NULL AND known IS NULL
UNION ALL
SELECT sale_id, 'OUT_OF_RANGE_DATE', 'Bronze', 'pos_transactions', 'sale date missing or outside the expected period'
FROM j WHERE d IS NULL OR d < DATE '2024-06-01' OR d > DATE '2025-06-14'
UNION ALL
SELECT sale_id, 'NEGATIVE_NET_SALE', 'Gold', 'pos_transactions', 'discount above the gross amount'
FROM j WHERE raw_net < 0
