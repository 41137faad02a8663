WITH marked AS (
    SELECT *, max(data_referencia) FILTER (inflow >= 300000)
        OVER (PARTITION BY codigo_cliente ORDER BY nth) AS last_reset_date
    FROM {{inflows}}
)
SELECT
    id, codigo_cliente, data_referencia, captacao_liquida_em_m, last_reset_date,
    if(inflow >= 300000, inflow, so_far)::DECIMAL(30,4) AS captacao_liq_acumulada_temp,
    if(inflow >= 300000, inflow, so_far - sum(if(last_reset_date = data_referencia, inflow, 0))
        OVER (PARTITION BY codigo_cliente ORDER BY nth))::DECIMAL(30,4) AS captacao_liq_acumulada
FROM marked
