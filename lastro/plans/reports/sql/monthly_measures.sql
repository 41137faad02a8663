-- Both monthly reports: each row of position measures with the facts that count for it.
SELECT
    p.*,
    abs(sum(if(table_name = 'tb_ordens_rf', amount, 0)))::DECIMAL(30,4) AS volume_operado_rf,
    abs(sum(if(table_name = 'tb_ordens_rv', amount, 0)))::DECIMAL(30,4) AS volume_operado_rv,
    sum(if(table_name = 'tb_saldo', amount, 0))::DECIMAL(30,4) AS saldo_cliente_total,
    coalesce(avg(amount) FILTER (table_name = 'tb_saldo'), 0)::DOUBLE AS saldo_cliente_medio
FROM {{position_measures}} p
LEFT JOIN {{fact_rows}} f
    ON f.data_referencia = p.data_referencia
    AND (p.whole_office OR f.codigo_assessor = p.codigo_assessor)
GROUP BY ALL
