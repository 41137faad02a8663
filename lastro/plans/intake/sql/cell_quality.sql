WITH written AS (
    SELECT 'positivador' AS kind, linha, nome_arquivo, modificado_em, to_json(r) AS cells
    FROM raw_positivador r
    UNION ALL SELECT 'ordens_rf', linha, nome_arquivo, modificado_em, to_json(r)
    FROM raw_ordens_rf r
    UNION ALL SELECT 'ordens_rv', linha, nome_arquivo, modificado_em, to_json(r)
    FROM raw_ordens_rv r
    UNION ALL SELECT 'saldo', linha, nome_arquivo, modificado_em, to_json(r)
    FROM raw_saldo r
),
typed AS (
    SELECT 'positivador' AS kind, linha, to_json(t) AS meanings FROM {{typed_positivador}} t
    UNION ALL SELECT 'ordens_rf', linha, to_json(t) FROM {{typed_ordens_rf}} t
    UNION ALL SELECT 'ordens_rv', linha, to_json(t) FROM {{typed_ordens_rv}} t
    UNION ALL SELECT 'saldo', linha, to_json(t) FROM {{typed_saldo}} t
),
judged AS (
    SELECT kind, linha, nome_arquivo, modificado_em, column_name,
           json_extract_string(cells, column_name) AS cell,
           coalesce(cell, '') IN {{missing_markers}} AS missing,
           json_extract_string(meanings, column_name) IS NOT NULL AS valid
    FROM (
        SELECT *, unnest(json_keys(cells)[4:]) AS column_name
        FROM written JOIN typed USING (kind, linha)
    )
)
SELECT
    kind, nome_arquivo, modificado_em, column_name,
    count(*) FILTER (valid) AS valid_cells,
    count(*) FILTER (missing) AS missing_cells,
    count(*) FILTER (NOT valid AND NOT missing) AS invalid_cells,
    arg_min(cell, linha) FILTER (NOT valid AND NOT missing) AS first_invalid
FROM judged
GROUP BY ALL
