WITH chosen AS (FROM {{deliveries}} WHERE kind = 'ordens_rv' AND newest_of_month)
SELECT data_ordem, codigo_cliente, ticker, lado, quantidade, volume,
       count(id) AS old_rows, count(linha) AS new_rows
FROM (
    FROM tb_ordens_rv
    WHERE date_trunc('month', data_ordem) IN (SELECT data_referencia FROM chosen)
    UNION ALL BY NAME
    FROM {{typed_ordens_rv}} JOIN chosen USING (nome_arquivo, modificado_em)
    WHERE data_ordem >= data_referencia
)
GROUP BY ALL
HAVING old_rows <> new_rows
