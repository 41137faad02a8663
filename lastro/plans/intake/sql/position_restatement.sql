WITH stored AS (
    SELECT *, date_trunc('month', data_posicao)::DATE AS data_referencia FROM tb_positivador
),
chosen AS (
    FROM {{deliveries}} SEMI JOIN stored USING (data_referencia)
    WHERE kind = 'positivador' AND newest_of_month
),
sides AS (
    SELECT data_referencia, codigo_cliente, false AS is_new, net_em_m, captacao_liquida_em_m
    FROM stored SEMI JOIN chosen USING (data_referencia)
    UNION ALL
    SELECT data_referencia, codigo_cliente, true, net_em_m, captacao_liquida_em_m
    FROM {{typed_positivador}} JOIN chosen USING (nome_arquivo, modificado_em)
    WHERE date_trunc('month', data_posicao) = data_referencia
),
compared AS (
    SELECT
        data_referencia, codigo_cliente,
        count(*) FILTER (NOT is_new) AS old_rows,
        count(*) FILTER (is_new) AS new_rows,
        coalesce(sum(net_em_m) FILTER (NOT is_new), 0)::DECIMAL(30,4) AS old_net,
        coalesce(sum(net_em_m) FILTER (is_new), 0)::DECIMAL(30,4) AS new_net,
        coalesce(sum(captacao_liquida_em_m) FILTER (NOT is_new), 0)::DECIMAL(30,4) AS old_captacao,
        coalesce(sum(captacao_liquida_em_m) FILTER (is_new), 0)::DECIMAL(30,4) AS new_captacao
    FROM sides
    GROUP BY ALL
)
SELECT
    data_referencia, codigo_cliente,
    CASE 0 WHEN old_rows THEN 'added' WHEN new_rows THEN 'removed' ELSE 'changed' END AS change,
    * EXCLUDE (data_referencia, codigo_cliente)
FROM compared
WHERE (old_rows, old_net, old_captacao) <> (new_rows, new_net, new_captacao)
