SELECT codigo_cliente, count(*) AS row_count, sum(inflow)::DECIMAL(30,4) AS total_inflow,
       min(data_referencia) FILTER (greatest(inflow, so_far) >= 300000) AS data_ativacao_300k
FROM {{inflows}}
GROUP BY ALL
