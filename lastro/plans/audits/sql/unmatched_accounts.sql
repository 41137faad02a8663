WITH accounts AS (
    SELECT
        codigo_cliente,
        count(*) FILTER (table_name = 'tb_positivador') AS position_rows,
        count(*) FILTER (table_name = 'tb_saldo') AS balance_rows,
        count(*) FILTER (table_name = 'tb_ordens_rf') AS rf_rows,
        count(*) FILTER (table_name = 'tb_ordens_rv') AS rv_rows,
        sum(if(table_name LIKE 'tb_ordens%', abs(amount), 0))::DECIMAL(30,4) AS gross_volume
    FROM {{fact_rows}}
    WHERE codigo_cliente IS NOT NULL
    GROUP BY ALL
)
SELECT
    codigo_cliente,
    CASE
        WHEN position_rows > 0 THEN 'no_name'
        WHEN codigo_cliente IN (SELECT codigo_cliente FROM tb_saldo WHERE nome_cliente IS NOT NULL)
            THEN 'no_position'
        ELSE 'neither'
    END AS reason,
    * EXCLUDE (codigo_cliente)
FROM accounts ANTI JOIN {{client_profiles}} USING (codigo_cliente)
