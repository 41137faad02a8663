WITH cells AS (
    SELECT table_name, column_name, json_extract_string(record, column_name) AS cell
    FROM information_schema.columns
    LEFT JOIN (
        SELECT 'tb_positivador' AS table_name, to_json(t) AS record FROM tb_positivador t
        UNION ALL SELECT 'tb_ordens_rf', to_json(t) FROM tb_ordens_rf t
        UNION ALL SELECT 'tb_ordens_rv', to_json(t) FROM tb_ordens_rv t
        UNION ALL SELECT 'tb_saldo', to_json(t) FROM tb_saldo t
        UNION ALL SELECT 'tb_profissao', to_json(t) FROM tb_profissao t
        UNION ALL SELECT 'tb_ativos', to_json(t) FROM tb_ativos t
        UNION ALL SELECT 'tb_rastreamento_arquivos', to_json(t) FROM tb_rastreamento_arquivos t
    ) USING (table_name)
    WHERE starts_with(table_name, 'tb_') AND data_type = 'VARCHAR'
)
SELECT
    table_name,
    column_name,
    count(cell) AS filled,
    count(*) FILTER (is_number) AS numeric_values,
    count(*) FILTER (is_number AND abs(try_cast(cell AS DOUBLE)) >= 1e9) AS large_values,
    large_values > 0 AS needs_text_format
FROM (SELECT *, regexp_full_match(cell, {{number_pattern}}) AS is_number FROM cells)
GROUP BY table_name, column_name
