SELECT data_referencia, ticker,
       (sum(count(*)) OVER (PARTITION BY data_referencia))::BIGINT AS month_orders,
       count(*) AS approx_orders
FROM (SELECT ticker, date_trunc('month', data_ordem)::DATE AS data_referencia FROM tb_ordens_rv)
WHERE ticker IS NOT NULL AND data_referencia IS NOT NULL
GROUP BY data_referencia, ticker
QUALIFY 100 * approx_orders >= month_orders
