WITH positions AS MATERIALIZED (
    SELECT codigo_cliente, data_referencia, codigo_assessor, coalesce(net_em_m, 0) AS net,
           coalesce(captacao_liquida_em_m, 0) AS inflow
    FROM {{monthly_positions}}
),
shifted AS (
    SELECT * REPLACE ((data_referencia + INTERVAL 1 MONTH)::DATE AS data_referencia) FROM positions
),
pairs AS (
    SELECT data_referencia, a.net AS was, b.net AS now, b.inflow,
           a.codigo_assessor AS old_advisor, b.codigo_assessor AS new_advisor,
           was + now IS NOT NULL AND old_advisor IS DISTINCT FROM new_advisor AS moved,
           was + now IS NOT NULL AND NOT moved AS stayed
    FROM shifted a FULL JOIN positions b USING (codigo_cliente, data_referencia)
),
lines AS (
    SELECT data_referencia, old_advisor AS codigo_assessor, was AS opening,
           if(now IS NULL, was, 0) AS departed, if(moved, was, 0) AS transferred_out
    FROM pairs WHERE was IS NOT NULL
    UNION ALL BY NAME
    SELECT data_referencia, new_advisor AS codigo_assessor, if(was IS NULL, now, 0) AS arrived,
           if(moved, now, 0) AS transferred_in, if(stayed, inflow, 0) AS net_inflow,
           if(stayed, now - was - inflow, 0) AS market, now AS closing
    FROM pairs WHERE now IS NOT NULL
)
SELECT data_referencia, codigo_assessor,
       coalesce(sum(COLUMNS(* EXCLUDE (data_referencia, codigo_assessor))), 0)::DECIMAL(30,4)
FROM lines
SEMI JOIN positions USING (data_referencia)
SEMI JOIN shifted USING (data_referencia)
GROUP BY data_referencia, codigo_assessor
