SELECT codigo_assessor, date_trunc('month', data_vencimento)::DATE AS maturity_month,
       count(*) AS holdings, count(DISTINCT codigo_cliente) AS accounts,
       sum(amount)::DECIMAL(30,4) AS amount_due
FROM (
    SELECT codigo_cliente, ticker, data_vencimento, sum(volume) AS amount,
           last(codigo_assessor ORDER BY data_ordem, id) AS codigo_assessor
    FROM tb_ordens_rf
    WHERE codigo_cliente IS NOT NULL AND ticker IS NOT NULL AND data_ordem IS NOT NULL
        AND data_vencimento > (SELECT max(data_ordem) FROM tb_ordens_rf)
    GROUP BY ALL
)
WHERE amount > 0
GROUP BY ALL
