SELECT table_name, data_referencia, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT table_name, data_referencia, id FROM {{fact_rows}}
    UNION ALL SELECT 'tb_profissao', NULL, id FROM tb_profissao
    UNION ALL SELECT 'tb_ativos', NULL, id FROM tb_ativos
    UNION ALL SELECT 'tb_rastreamento_arquivos', NULL, id FROM tb_rastreamento_arquivos
)
GROUP BY ALL
