WITH chosen AS (
    SELECT *, 'tb_' || kind AS table_name FROM {{deliveries}} WHERE newest_of_month AND due
)
SELECT table_name, data_referencia, nome_arquivo, modificado_em, count(*) AS row_count,
       count(DISTINCT codigo_cliente) AS accounts, sum(amount)::DECIMAL(30,4) AS amount
FROM (
    FROM {{fact_rows}} ANTI JOIN chosen USING (table_name, data_referencia)
    UNION ALL BY NAME
    FROM {{delivered_rows}} JOIN chosen USING (kind, nome_arquivo, modificado_em, data_referencia)
    WHERE row_month = data_referencia
)
GROUP BY ALL
