SELECT
    later.codigo_cliente,
    later.data_referencia,
    earlier.data_referencia AS previous_month,
    CASE
        WHEN date_diff('month', previous_month, later.data_referencia) > 1 THEN 'gap'
        WHEN later.net_em_m_1 <> earlier.net_em_m THEN 'mismatch'
    END AS problem,
    later.net_em_m_1 AS opening,
    earlier.net_em_m AS previous_close,
    (opening - previous_close)::DECIMAL(30,4) AS difference
FROM {{monthly_positions}} later
ASOF JOIN {{monthly_positions}} earlier
    ON later.codigo_cliente = earlier.codigo_cliente
    AND later.data_referencia > earlier.data_referencia
WHERE problem IS NOT NULL
