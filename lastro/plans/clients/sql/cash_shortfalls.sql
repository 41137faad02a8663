WITH projected AS (
    SELECT *, date_trunc('month', data_saldo)::DATE AS data_referencia,
           list_transform([1, 2, 3, 4], lambda n: coalesce(list_sum([d0, d1, d2, d3][:n]), 0))
               AS cash
    FROM tb_saldo
    WHERE codigo_cliente IS NOT NULL AND data_saldo IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY codigo_cliente, data_referencia ORDER BY data_saldo DESC, id DESC) = 1
)
SELECT codigo_cliente, data_saldo, nome_cliente, projected.codigo_assessor,
       list_position(list_transform(cash, lambda c: c < 0), true) - 1 AS first_negative_day,
       -list_min(cash)::DECIMAL(30,4) AS shortfall,
       net_em_m
FROM projected LEFT JOIN {{monthly_positions}} USING (codigo_cliente, data_referencia)
WHERE list_min(cash) < 0
