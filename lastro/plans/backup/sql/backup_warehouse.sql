WITH per_table AS (
    SELECT table_name, count(id) AS n, count(DISTINCT day) AS days,
           count(id) - count(day) AS undated
    FROM unnest(['tb_positivador', 'tb_ordens_rf', 'tb_ordens_rv', 'tb_saldo']) f (table_name)
    LEFT JOIN {{fact_rows}} USING (table_name)
    GROUP BY ALL
    UNION ALL SELECT 'tb_profissao', count(*), 0, 0 FROM tb_profissao
    UNION ALL SELECT 'tb_ativos', count(*), 0, 0 FROM tb_ativos
    UNION ALL SELECT 'tb_rastreamento_arquivos', count(*), 0, 0 FROM tb_rastreamento_arquivos
)
SELECT table_name, n AS total_rows, n > 0 AS full_backup_created, days AS files_created,
       undated AS invalid_dates, 0::BIGINT AS errors
FROM per_table
UNION ALL
SELECT 'TOTAL', sum(n)::BIGINT, NULL, sum(days)::BIGINT, sum(undated)::BIGINT, 0 FROM per_table
