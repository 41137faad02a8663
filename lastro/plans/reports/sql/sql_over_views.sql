WITH clients AS MATERIALIZED {{client_profiles}}
SELECT
    a.data_referencia,
    a.codigo_assessor,
    a.net_total::DOUBLE / nullif(o.net_total, 0)::DOUBLE AS net_share,
    a.receita_bruta_total::DOUBLE / nullif(o.receita_bruta_total, 0)::DOUBLE AS receita_share,
    (
        SELECT count(DISTINCT codigo_cliente) FROM clients c
        WHERE c.codigo_assessor = a.codigo_assessor AND c.data_ativacao_300k = a.data_referencia
    ) AS clientes_300k
FROM {{advisor_monthly}} a
JOIN {{office_monthly}} o USING (data_referencia)
WHERE a.codigo_assessor IS NOT NULL
