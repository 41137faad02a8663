SELECT data_referencia, codigo_assessor, (row_number() OVER best_first)::INTEGER AS client_rank,
       codigo_cliente, receita,
       (sum(receita) OVER best_first)::DOUBLE / (sum(receita) OVER book)::DOUBLE AS cumulative_share
FROM (
    SELECT date_trunc('month', data_posicao)::DATE AS data_referencia, codigo_assessor,
           codigo_cliente, sum(receita_no_mes)::DECIMAL(30,4) AS receita
    FROM tb_positivador
    WHERE data_posicao IS NOT NULL AND codigo_assessor IS NOT NULL AND codigo_cliente IS NOT NULL
    GROUP BY ALL
    HAVING receita > 0
)
WINDOW book AS (PARTITION BY data_referencia, codigo_assessor),
       best_first AS (book ORDER BY receita DESC, codigo_cliente)
QUALIFY client_rank <= 50
