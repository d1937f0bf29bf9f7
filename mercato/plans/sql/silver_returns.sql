-- Silver returns: return date, reason label, quantity and refund floored at zero.
WITH t AS (
    SELECT return_id, sale_id, product_id, store_id, CLEAN(return_date) AS return_date,
           CLEAN(returned_quantity) AS returned_quantity, CLEAN(reason_code) AS reason_code,
           CLEAN(return_channel) AS return_channel, CLEAN(return_status) AS return_status,
           CLEAN(refund) AS refund
    FROM product_returns
)
SELECT return_id, sale_id, product_id, store_id, PDATE(return_date) AS return_date,
       greatest(WHOLE(returned_quantity), 0) AS returned_quantity, reason_code,
       CASE reason_code WHEN 'DAMAGED' THEN 'Producto dañado' WHEN 'WRONG_ITEM' THEN 'Producto incorrecto'
            WHEN 'LATE_DELIVERY' THEN 'Entrega tardía' WHEN 'CUSTOMER_REGRET' THEN 'Arrepentimiento del cliente'
            WHEN 'QUALITY_ISSUE' THEN 'Problema de calidad' ELSE 'Motivo no clasificado' END AS reason,
       return_channel, return_status, greatest(MONEY(refund), 0)::DECIMAL(18, 2) AS refund
FROM t
