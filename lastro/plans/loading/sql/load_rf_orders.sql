WITH chosen AS (FROM {{deliveries}} WHERE kind = 'ordens_rf' AND newest_of_kind AND due)
SELECT * EXCLUDE (id)
FROM tb_ordens_rf ANTI JOIN chosen ON date_trunc('month', data_ordem) = data_referencia
UNION ALL
SELECT t.* EXCLUDE (linha, nome_arquivo, modificado_em, name_date)
FROM {{typed_ordens_rf}} t JOIN chosen USING (nome_arquivo, modificado_em)
WHERE date_trunc('month', data_ordem) = data_referencia
