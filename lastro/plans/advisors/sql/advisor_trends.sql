WITH totals AS MATERIALIZED (
    FROM {{position_measures}} WHERE data_referencia IS NOT NULL AND codigo_assessor IS NOT NULL
)
SELECT
    t.data_referencia, t.codigo_assessor, t.net_total, t.receita_bruta_total,
    (t.net_total - max(e.net_total)
        FILTER (date_diff('month', e.data_referencia, t.data_referencia) = 1))::DECIMAL(30,4)
        AS net_change,
    sum(e.captacao_liquida_total)
        FILTER (year(e.data_referencia) = year(t.data_referencia))::DECIMAL(30,4) AS captacao_ytd,
    sum(e.receita_bruta_total)
        FILTER (date_diff('month', e.data_referencia, t.data_referencia) < 12)::DECIMAL(30,4)
        AS receita_12m,
    if(t.net_total > 0, 12 * t.receita_bruta_total::DOUBLE / t.net_total::DOUBLE, NULL)
        AS annual_roa,
    (rank() OVER (PARTITION BY t.data_referencia ORDER BY t.receita_bruta_total DESC))::INTEGER
        AS revenue_rank
FROM totals t
JOIN totals e ON e.codigo_assessor = t.codigo_assessor AND e.data_referencia <= t.data_referencia
GROUP BY t.data_referencia, t.codigo_assessor, t.net_total, t.receita_bruta_total
