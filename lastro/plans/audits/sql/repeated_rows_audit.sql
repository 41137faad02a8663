WITH alike AS (
    SELECT 'tb_positivador' AS table_name, ids
    FROM (SELECT list(id) AS ids, * EXCLUDE (id) FROM tb_positivador GROUP BY ALL)
    UNION ALL SELECT 'tb_ordens_rf', ids
    FROM (SELECT list(id) AS ids, * EXCLUDE (id) FROM tb_ordens_rf GROUP BY ALL)
    UNION ALL SELECT 'tb_ordens_rv', ids
    FROM (SELECT list(id) AS ids, * EXCLUDE (id) FROM tb_ordens_rv GROUP BY ALL)
    UNION ALL SELECT 'tb_saldo', ids
    FROM (SELECT list(id) AS ids, * EXCLUDE (id) FROM tb_saldo GROUP BY ALL)
)
SELECT f.table_name, id AS first_id, list_max(ids) AS last_id, len(ids) AS copies,
       data_referencia, codigo_cliente, ((copies - 1) * amount)::DECIMAL(30,4) AS excess_amount
FROM alike JOIN {{fact_rows}} f ON f.table_name = alike.table_name AND id = list_min(ids)
WHERE len(ids) > 1
