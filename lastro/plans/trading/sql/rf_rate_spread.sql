SELECT date_trunc('month', data_ordem)::DATE AS data_referencia, tipo_ativo, indexador,
       count(*) AS order_count, sum(o.volume)::DECIMAL(30,4) AS volume,
       sum(o.volume * taxa_cliente)::DOUBLE / sum(o.volume)::DOUBLE AS mean_taxa_cliente,
       sum(o.volume * spread)::DOUBLE / sum(o.volume)::DOUBLE AS mean_spread,
       median(spread::DOUBLE) AS median_spread
FROM (SELECT *, taxa_tmr - taxa_cliente AS spread FROM tb_ordens_rf) o
WHERE o.volume > 0 AND data_ordem IS NOT NULL AND spread IS NOT NULL
GROUP BY ALL
