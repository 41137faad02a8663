SELECT * EXCLUDE (modificado_em, name_date)
FROM {{typed_ordens_rv}}
QUALIFY data_ordem
    >= date_trunc('month', max(data_ordem) OVER (PARTITION BY nome_arquivo, modificado_em))
