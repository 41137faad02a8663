SELECT codigo_cliente, min(data_referencia) AS valid_from,
       lead(min(data_referencia)) OVER (PARTITION BY codigo_cliente ORDER BY min(data_referencia))
           AS valid_to,
       codigo_assessor, max(data_referencia) AS last_seen, count(*) AS months_seen
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY codigo_cliente ORDER BY data_referencia)
           - row_number()
               OVER (PARTITION BY codigo_cliente, codigo_assessor ORDER BY data_referencia)
               AS run
    FROM {{monthly_positions}}
    WHERE codigo_assessor IS NOT NULL
)
GROUP BY codigo_cliente, codigo_assessor, run
