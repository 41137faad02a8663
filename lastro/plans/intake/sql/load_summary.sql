WITH footers AS (
    SELECT kind, linha, true AS footer
    FROM (
        SELECT 'ordens_rf' AS kind, linha, data_ordem FROM raw_ordens_rf
        UNION ALL SELECT 'ordens_rv', linha, data_ordem FROM raw_ordens_rv
    )
    WHERE coalesce(data_ordem, '') IN {{missing_markers}}
        OR regexp_matches(lower(data_ordem), 'total|nenhum filtro aplicado|filtros aplicados')
),
stored AS (
    SELECT table_name[4:] AS kind, data_referencia, count(*) AS held FROM {{fact_rows}} GROUP BY ALL
)
SELECT
    kind, nome_arquivo, modificado_em, data_referencia,
    count(*) AS rows_read,
    count(footer) AS rows_footer,
    count(*) FILTER (footer IS NULL AND day IS NULL) AS rows_undated,
    count(day) FILTER (row_month IS DISTINCT FROM data_referencia) AS rows_other_month,
    count(*) FILTER (row_month = data_referencia) AS rows_inserted,
    coalesce(any_value(held), 0) AS rows_deleted
FROM {{delivered_rows}}
LEFT JOIN footers USING (kind, linha)
LEFT JOIN stored USING (kind, data_referencia)
GROUP BY ALL
