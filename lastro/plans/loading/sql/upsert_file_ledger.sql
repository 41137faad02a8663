WITH batch AS (
    SELECT nome_arquivo, kind, modificado_em, recorded, TIMESTAMP '2025-01-12' AS run_time
    FROM {{report_files}} LEFT JOIN {{ledger_times}} USING (nome_arquivo)
    WHERE recorded IS NULL OR abs(epoch_us(modificado_em) - recorded) > 1000000
)
SELECT id, nome_arquivo, nome_tabela,
       coalesce(modificado_em, ultima_modificacao) AS ultima_modificacao,
       coalesce(run_time, ultimo_processamento) AS ultimo_processamento
FROM tb_rastreamento_arquivos LEFT JOIN batch USING (nome_arquivo)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM tb_rastreamento_arquivos)
           + row_number() OVER (ORDER BY modificado_em, nome_arquivo),
       nome_arquivo, 'tb_' || kind, modificado_em, run_time
FROM batch
WHERE recorded IS NULL
