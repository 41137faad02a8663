WITH masks AS (
    SELECT id, measure, {{masked_amount}} AS masked
    FROM tb_positivador
    UNPIVOT INCLUDE NULLS (amount FOR measure IN (net_em_m, captacao_liquida_em_m, receita_no_mes))
)
SELECT
    dense_rank() OVER (ORDER BY date_trunc('month', data_posicao) NULLS LAST) - 1
        AS data_referencia,
    dense_rank() OVER (ORDER BY codigo_cliente NULLS LAST) - 1 AS codigo_cliente,
    dense_rank() OVER (ORDER BY codigo_assessor NULLS LAST) - 1 AS codigo_assessor,
    dense_rank() OVER (ORDER BY profissao NULLS LAST) - 1 AS profissao,
    m.* EXCLUDE (id)
FROM tb_positivador
JOIN (
    FROM masks
    PIVOT (any_value(masked) FOR measure IN (net_em_m, captacao_liquida_em_m, receita_no_mes))
) m USING (id)
