SELECT
    f.codigo_cliente,
    data_referencia,
    count(p.id) AS position_rows,
    coalesce(sum(net_em_m), 0)::DECIMAL(30,4) AS net_total,
    coalesce(sum(captacao_liquida_em_m), 0)::DECIMAL(30,4) AS captacao_liquida_total,
    coalesce(sum(receita_no_mes), 0)::DECIMAL(30,4) AS receita_bruta_total,
    count(*) FILTER (table_name = 'tb_ordens_rf') AS rf_orders,
    count(*) FILTER (table_name = 'tb_ordens_rv') AS rv_orders,
    abs(sum(if(table_name = 'tb_ordens_rf', amount, 0)))::DECIMAL(30,4) AS volume_operado_rf,
    abs(sum(if(table_name = 'tb_ordens_rv', amount, 0)))::DECIMAL(30,4) AS volume_operado_rv,
    sum(if(table_name = 'tb_saldo', amount, 0))::DECIMAL(30,4) AS saldo_cliente_total
FROM {{fact_rows}} f
LEFT JOIN (SELECT 'tb_positivador' AS table_name, * FROM tb_positivador) p USING (table_name, id)
WHERE f.codigo_cliente IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
