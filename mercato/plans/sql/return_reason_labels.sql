-- Every raw return reason code with its description and return count.
WITH g AS (SELECT reason_code AS raw_reason_code, count(*)::BIGINT AS returns FROM product_returns GROUP BY 1),
c AS (SELECT *, CLEAN(raw_reason_code) AS code FROM g)
SELECT raw_reason_code,
       CASE code WHEN 'DAMAGED' THEN 'Producto dañado' WHEN 'WRONG_ITEM' THEN 'Producto incorrecto'
            WHEN 'LATE_DELIVERY' THEN 'Entrega tardía' WHEN 'CUSTOMER_REGRET' THEN 'Arrepentimiento del cliente'
            WHEN 'QUALITY_ISSUE' THEN 'Problema de calidad' ELSE 'Motivo no clasificado' END AS reason,
       returns
FROM c
