WITH placed AS (
    SELECT
        *,
        (1 + (row_number() OVER (PARTITION BY data_ordem ORDER BY id) - 1) // 1048575)::INTEGER
            AS piece
    FROM tb_ordens_rf
    WHERE data_ordem IS NOT NULL
),
flagged AS (
    SELECT data_ordem, piece, list(DISTINCT name) AS names
    FROM placed UNPIVOT (
        cell FOR name IN (codigo_assessor, tipo_ativo, ticker, nome_papel, indexador, tipo_operacao)
    )
    WHERE regexp_full_match(cell, {{number_pattern}}) AND abs(try_cast(cell AS DOUBLE)) >= 1e9
    GROUP BY ALL
)
SELECT
    data_ordem,
    piece,
    strftime(data_ordem, 'tb_ordens_rf/%Y/%m/tb_ordens_rf_%Y-%m-%d')
        || if(piece > 1, '_' || piece, '') || '.xlsx' AS path,
    count(*) AS row_count,
    coalesce(sum(volume), 0)::DECIMAL(30,4) AS volume,
    coalesce(array_to_string(list_filter(
        ['codigo_assessor', 'tipo_ativo', 'ticker', 'nome_papel', 'indexador', 'tipo_operacao'],
        lambda name: list_contains(names, name)
    ), ','), '') AS text_columns
FROM placed LEFT JOIN flagged USING (data_ordem, piece)
GROUP BY data_ordem, piece, names
