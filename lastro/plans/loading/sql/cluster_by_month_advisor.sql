SELECT table_name, data_referencia, codigo_assessor, count(*) AS row_count,
       min(day) AS first_day, max(day) AS last_day, sum(amount)::DECIMAL(30,4) AS amount
FROM {{fact_rows}}
GROUP BY ALL
