SELECT codigo_cliente, min(data_referencia) AS data_ativacao_300k
FROM {{inflows}}
WHERE greatest(inflow, so_far) >= 300000 AND data_posicao IS NOT NULL
GROUP BY ALL
