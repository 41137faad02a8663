SELECT nome_arquivo, kind, 'tb_' || kind AS nome_tabela, data_dados, modificado_em,
       octet_length(conteudo) AS size_bytes,
       row_number() OVER (PARTITION BY kind ORDER BY modificado_em DESC, nome_arquivo DESC) = 1
           AS is_newest
FROM {{report_files}}
