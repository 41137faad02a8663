SELECT *, date_trunc('month', data_ordem)::DATE AS data_referencia
FROM (
    SELECT true AS fixed, data_ordem, codigo_assessor, codigo_cliente, tipo_ativo,
           coalesce(volume, 0) AS volume, coalesce(receita_a_dividir, 0) AS receita
    FROM tb_ordens_rf
    UNION ALL
    SELECT false, data_ordem, codigo_assessor, codigo_cliente, tipo_produto,
           coalesce(volume, 0), coalesce(receita_corretagem, 0)
    FROM tb_ordens_rv
)
