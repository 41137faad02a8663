WITH positions AS MATERIALIZED {{monthly_positions}},
members AS (
    SELECT codigo_cliente, min(data_referencia) AS cohort_month
    FROM positions WHERE ativou_em_m = 'Sim' GROUP BY ALL
),
ages AS (
    SELECT *, unnest(generate_series(
        0, date_diff('month', cohort_month, (SELECT max(data_referencia) FROM positions))
    ))::INTEGER AS months_since
    FROM members
)
SELECT cohort_month, months_since, count(*) AS cohort_size, count(id) AS retained,
       count(id) / count(*) AS retention, coalesce(sum(net_em_m), 0)::DECIMAL(30,4) AS net_total
FROM ages
LEFT JOIN (FROM positions WHERE evadiu_em_m IS DISTINCT FROM 'Sim') p
    ON p.codigo_cliente = ages.codigo_cliente
    AND data_referencia = cohort_month + to_months(months_since)
GROUP BY ALL
