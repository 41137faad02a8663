WITH chosen AS (FROM {{deliveries}} WHERE kind = 'saldo' AND newest_of_kind AND due)
SELECT * EXCLUDE (id)
FROM tb_saldo ANTI JOIN chosen ON date_trunc('month', data_saldo) = data_referencia
UNION ALL
SELECT t.* EXCLUDE (linha, nome_arquivo, modificado_em)
FROM {{typed_saldo}} t JOIN chosen USING (nome_arquivo, modificado_em)
