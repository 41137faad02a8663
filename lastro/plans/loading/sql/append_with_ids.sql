FROM tb_saldo
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM tb_saldo) + row_number() OVER (ORDER BY linha),
       * EXCLUDE (linha, nome_arquivo)
FROM {{clean_balances}}
WHERE data_saldo IS NOT NULL
