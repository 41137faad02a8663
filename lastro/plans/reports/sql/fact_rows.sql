-- The rows of the four facts by what they share.
SELECT *, date_trunc('month', day)::DATE AS data_referencia
FROM (
    SELECT 'tb_positivador' AS table_name, id, codigo_cliente, codigo_assessor,
           data_posicao::DATE AS day, coalesce(net_em_m, 0) AS amount
    FROM tb_positivador
    UNION ALL
    SELECT 'tb_ordens_rf', id, codigo_cliente, codigo_assessor, data_ordem, coalesce(volume, 0)
    FROM tb_ordens_rf
    UNION ALL
    SELECT 'tb_ordens_rv', id, codigo_cliente, codigo_assessor, data_ordem, coalesce(volume, 0)
    FROM tb_ordens_rv
    UNION ALL
    SELECT 'tb_saldo', id, codigo_cliente, codigo_assessor, data_saldo, coalesce(saldo_total, 0)
    FROM tb_saldo
)
