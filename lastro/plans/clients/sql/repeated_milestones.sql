WITH RECURSIVE dated AS MATERIALIZED (
    SELECT codigo_cliente, id, data_referencia, inflow,
           row_number() OVER (PARTITION BY codigo_cliente ORDER BY nth) AS step
    FROM {{inflows}}
    WHERE data_posicao IS NOT NULL
),
walk AS (
    SELECT *, inflow::DECIMAL(30,4) AS accumulated, 1::BIGINT AS rows_taken
    FROM dated WHERE step = 1
    UNION ALL
    SELECT d.*,
           d.inflow + if(greatest(w.inflow, w.accumulated) >= 300000, 0, w.accumulated),
           1 + if(greatest(w.inflow, w.accumulated) >= 300000, 0, w.rows_taken)
    FROM walk w JOIN dated d ON d.codigo_cliente = w.codigo_cliente AND d.step = w.step + 1
)
SELECT codigo_cliente,
       (row_number() OVER (PARTITION BY codigo_cliente ORDER BY step))::INTEGER AS milestone_number,
       id AS position_id, data_referencia, accumulated, rows_taken
FROM walk
WHERE greatest(inflow, accumulated) >= 300000
