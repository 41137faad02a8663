SELECT * EXCLUDE (chart) REPLACE (valor::BIGINT AS valor)
FROM {{chart_segments}}
WHERE chart = 'client_mix'
