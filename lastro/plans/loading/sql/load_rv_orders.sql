WITH chosen AS (FROM {{deliveries}} WHERE kind = 'ordens_rv' AND newest_of_kind AND due)
SELECT * EXCLUDE (id)
FROM tb_ordens_rv ANTI JOIN chosen ON date_trunc('month', data_ordem) = data_referencia
UNION ALL
SELECT t.* EXCLUDE (linha, nome_arquivo, modificado_em, name_date)
FROM {{typed_ordens_rv}} t JOIN chosen USING (nome_arquivo, modificado_em)
WHERE date_trunc('month', data_ordem) = data_referencia
