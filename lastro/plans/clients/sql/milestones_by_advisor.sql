SELECT data_referencia, codigo_assessor, count(*) AS clientes_300k,
       count(*) FILTER (inflow >= 300000) AS by_single_inflow,
       coalesce(sum(net_em_m), 0)::DECIMAL(30,4) AS net_total,
       avg(date_diff('month', data_cadastro, data_posicao)) AS mean_months
FROM (
    SELECT DISTINCT ON (codigo_cliente) *
    FROM {{inflows}}
    WHERE greatest(inflow, so_far) >= 300000 AND data_posicao IS NOT NULL
    ORDER BY nth
)
GROUP BY ALL
