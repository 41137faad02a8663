-- The position rows with a client and a net inflow, with the client's sum so far.
SELECT *, date_trunc('month', data_posicao)::DATE AS data_referencia,
       captacao_liquida_em_m AS inflow,
       row_number() OVER history AS nth,
       sum(captacao_liquida_em_m) OVER history AS so_far
FROM tb_positivador
WHERE codigo_cliente IS NOT NULL AND captacao_liquida_em_m IS NOT NULL
WINDOW history AS (PARTITION BY codigo_cliente ORDER BY data_posicao NULLS FIRST, id)
