WITH chosen AS (FROM {{deliveries}} WHERE kind = 'positivador' AND newest_of_kind AND due)
SELECT * EXCLUDE (id)
FROM tb_positivador ANTI JOIN chosen ON date_trunc('month', data_posicao) = data_referencia
UNION ALL
SELECT t.* EXCLUDE (linha, nome_arquivo, modificado_em, name_date)
FROM {{typed_positivador}} t JOIN chosen USING (nome_arquivo, modificado_em)
WHERE date_trunc('month', data_posicao) = data_referencia
