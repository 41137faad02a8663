-- Each delivery: whether it is the newest of its kind or month, and whether a load would take it.
SELECT
    kind, nome_arquivo, modificado_em, data_referencia,
    row_number() OVER (PARTITION BY kind ORDER BY modificado_em DESC, nome_arquivo DESC) = 1
        AS newest_of_kind,
    data_referencia IS NOT NULL AND row_number() OVER (
        PARTITION BY kind, data_referencia ORDER BY modificado_em DESC, nome_arquivo DESC
    ) = 1 AS newest_of_month,
    data_referencia IS NOT NULL AND CASE
        WHEN recorded IS NOT NULL THEN abs(epoch_us(modificado_em) - recorded) > 1000000
        ELSE kind <> 'saldo' OR NOT EXISTS (FROM tb_saldo WHERE data_saldo = name_date)
    END AS due
FROM (
    SELECT DISTINCT kind, nome_arquivo, modificado_em, name_date, data_referencia
    FROM {{delivered_rows}}
)
LEFT JOIN {{ledger_times}} USING (nome_arquivo)
