SELECT data_referencia, tipo_ativo, categoria, count(*) AS order_count,
       count(DISTINCT codigo_cliente) AS accounts,
       sum(abs(volume))::DECIMAL(30,4) AS gross_volume,
       abs(sum(volume))::DECIMAL(30,4) AS volume_operado,
       sum(receita)::DECIMAL(30,4) AS receita
FROM {{all_orders}}
LEFT JOIN (SELECT DISTINCT ON (tipo_ativo) * FROM tb_ativos ORDER BY id) USING (tipo_ativo)
GROUP BY ALL
