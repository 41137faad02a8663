-- The raw rows of all feeds by what they share, with their own month and their delivery's.
SELECT
    *,
    date_trunc('month', day)::DATE AS row_month,
    date_trunc('month', if(
        kind LIKE 'ordens%',
        max(day) OVER (PARTITION BY kind, nome_arquivo, modificado_em),
        name_date
    ))::DATE AS data_referencia
FROM (
    SELECT 'positivador' AS kind, linha, nome_arquivo, modificado_em, name_date, codigo_cliente,
           data_posicao::DATE AS day, coalesce(net_em_m, 0) AS amount
    FROM {{typed_positivador}}
    UNION ALL
    SELECT 'ordens_rf', linha, nome_arquivo, modificado_em, name_date, codigo_cliente,
           data_ordem, coalesce(volume, 0)
    FROM {{typed_ordens_rf}}
    UNION ALL
    SELECT 'ordens_rv', linha, nome_arquivo, modificado_em, name_date, codigo_cliente,
           data_ordem, coalesce(volume, 0)
    FROM {{typed_ordens_rv}}
    UNION ALL
    SELECT 'saldo', linha, nome_arquivo, modificado_em, name_date, codigo_cliente,
           name_date, coalesce(saldo_total, 0)
    FROM {{typed_saldo}}
)
