SELECT data_referencia, codigo_assessor,
       count(*) FILTER (fixed) AS rf_orders, count(*) FILTER (NOT fixed) AS rv_orders,
       abs(sum(if(fixed, volume, 0)))::DECIMAL(30,4) AS volume_operado_rf,
       abs(sum(if(fixed, 0, volume)))::DECIMAL(30,4) AS volume_operado_rv,
       sum(receita)::DECIMAL(30,4) AS receita
FROM {{all_orders}}
GROUP BY ALL
