WITH RECURSIVE identities AS MATERIALIZED (
    SELECT DISTINCT codigo_cliente, lower(trim(nome_cliente, ' ')) AS name,
                    data_nascimento::DATE AS born
    FROM tb_positivador JOIN tb_saldo USING (codigo_cliente)
    WHERE name <> '' AND born IS NOT NULL
),
reach (codigo_cliente, other) AS (
    SELECT codigo_cliente, codigo_cliente FROM tb_positivador WHERE codigo_cliente IS NOT NULL
    UNION
    SELECT reach.codigo_cliente, b.codigo_cliente
    FROM reach
    JOIN identities a ON a.codigo_cliente = reach.other
    JOIN identities b USING (name, born)
)
SELECT codigo_cliente, min(other) AS holder_id, count(*) AS holder_accounts FROM reach GROUP BY ALL
