SELECT DISTINCT ON (codigo_cliente)
    * EXCLUDE (linha, nome_arquivo, modificado_em, name_date), name_date AS data_saldo, nome_arquivo
FROM {{typed_saldo}}
WHERE codigo_cliente IS NOT NULL AND name_date IS NOT NULL
ORDER BY name_date DESC, modificado_em DESC, linha DESC
