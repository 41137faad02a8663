-- One row per row and measure of the advisor report, with coded keys and the masked value.
WITH coded AS (
    SELECT
        dense_rank() OVER (ORDER BY data_referencia NULLS LAST) - 1 AS month_code,
        dense_rank() OVER (ORDER BY codigo_assessor NULLS LAST) - 1 AS advisor_code,
        COLUMNS(* EXCLUDE (data_referencia, codigo_assessor))::DECIMAL(38,8)
    FROM {{advisor_monthly}}
)
SELECT *, CASE
    WHEN amount = 0 THEN '0'
    WHEN measure LIKE 'clientes%' THEN left(amount::VARCHAR, 1) || '*'
    ELSE {{masked_amount}}
END AS masked
FROM coded UNPIVOT (amount FOR measure IN (COLUMNS(* EXCLUDE (month_code, advisor_code))))
