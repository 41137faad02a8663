WITH RECURSIVE positions AS MATERIALIZED {{monthly_positions}},
spans AS (
    SELECT codigo_cliente, min(data_referencia) AS first_month, max(data_referencia) AS last_month,
           date_diff('month', first_month, last_month)::INTEGER AS months,
           arg_min(net_em_m, data_referencia) AS opening,
           arg_max(net_em_m, data_referencia) AS closing
    FROM positions
    WHERE net_em_m IS NOT NULL
    GROUP BY codigo_cliente
    HAVING months > 0
),
flows (codigo_cliente, amount, power) AS (
    SELECT codigo_cliente, opening * 10000, months FROM spans
    UNION ALL SELECT codigo_cliente, -closing * 10000, 0 FROM spans
    UNION ALL
    SELECT codigo_cliente, captacao_liquida_em_m * 10000,
           date_diff('month', data_referencia, last_month)
    FROM spans JOIN positions USING (codigo_cliente)
    WHERE data_referencia > first_month AND data_referencia <= last_month
),
-- Flows of one month are netted as decimals; as doubles they would cancel with a loss of digits.
terms AS MATERIALIZED (
    SELECT codigo_cliente, power, sum(amount) AS amount FROM flows GROUP BY ALL
),
halving (codigo_cliente, step, low, high) AS (
    SELECT codigo_cliente, 0, 0.5::DOUBLE, 2::DOUBLE
    FROM terms
    GROUP BY codigo_cliente
    HAVING sum(amount * pow(0.5, power)) < 0 AND sum(amount * pow(2, power)) > 0
    UNION ALL
    SELECT codigo_cliente, step + 1,
           if(sum(amount * pow((low + high) / 2, power)) < 0, (low + high) / 2, low),
           if(sum(amount * pow((low + high) / 2, power)) < 0, high, (low + high) / 2)
    FROM halving JOIN terms USING (codigo_cliente)
    WHERE step < 50
    GROUP BY codigo_cliente, step, low, high
)
SELECT codigo_cliente, months, opening, closing, low AS monthly_growth
FROM spans LEFT JOIN (FROM halving WHERE step = 50) USING (codigo_cliente)
