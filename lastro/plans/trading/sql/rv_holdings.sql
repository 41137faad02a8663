WITH RECURSIVE numbered AS (
    SELECT codigo_cliente, ticker, date_trunc('month', data_ordem)::DATE AS data_referencia,
           quantidade::HUGEINT AS units, abs(volume)::DOUBLE AS amount, lado = 'C' AS buys,
           row_number() OVER (PARTITION BY codigo_cliente, ticker ORDER BY data_ordem, id) AS nth
    FROM tb_ordens_rv
    WHERE codigo_cliente IS NOT NULL AND ticker IS NOT NULL AND data_ordem IS NOT NULL
      AND volume IS NOT NULL AND quantidade > 0 AND lado IN ('C', 'V')
),
walk (codigo_cliente, ticker, data_referencia, nth, covered, held, cost, proceeds, cost_sold, uncovered) AS (
    SELECT DISTINCT codigo_cliente, ticker, NULL::DATE, 0::BIGINT, 0::HUGEINT, 0::HUGEINT,
           0::DOUBLE, 0::DOUBLE, 0::DOUBLE, 0::HUGEINT
    FROM numbered
    UNION ALL
    SELECT o.codigo_cliente, o.ticker, o.data_referencia, o.nth,
           IF(buys, 0, least(units, w.held)) AS taken,
           w.held + IF(buys, units, -taken),
           IF(buys, w.cost + amount, w.cost * (w.held - taken) / greatest(w.held, 1)),
           amount * taken / units,
           w.cost * taken / greatest(w.held, 1),
           IF(buys, 0, units - taken)
    FROM walk AS w
    JOIN numbered AS o ON o.codigo_cliente = w.codigo_cliente AND o.ticker = w.ticker AND o.nth = w.nth + 1
)
SELECT codigo_cliente, ticker, data_referencia, arg_max(held::DECIMAL(30,0), nth) AS held,
       arg_max(cost, nth) AS cost, sum(proceeds) AS proceeds, sum(cost_sold) AS cost_sold,
       sum(uncovered)::DECIMAL(30,0) AS uncovered
FROM walk
WHERE nth > 0
GROUP BY ALL
