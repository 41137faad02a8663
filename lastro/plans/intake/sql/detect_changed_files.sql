SELECT
    nome_arquivo,
    kind,
    epoch_us(modificado_em) - recorded AS drift_micros,
    CASE
        WHEN recorded IS NOT NULL THEN if(abs(drift_micros) > 1000000, 'changed', 'unchanged')
        WHEN kind = 'saldo' AND data_dados IN (SELECT data_saldo FROM tb_saldo) THEN 'date_loaded'
        ELSE 'new'
    END AS status,
    CASE
        WHEN recorded IS NOT NULL THEN abs(drift_micros) > 1000000
        ELSE kind <> 'saldo' OR NOT EXISTS (FROM tb_saldo WHERE data_saldo = data_dados)
    END AS should_process
FROM {{report_files}}
LEFT JOIN {{ledger_times}} USING (nome_arquivo)
