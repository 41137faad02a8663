SELECT *, CASE
    WHEN regexp_full_match(token, '\d{8}') THEN try_strptime(token, '%Y%m%d')::DATE
END AS data_dados
FROM (
    SELECT *, split_part(nome_arquivo, '_', if(kind LIKE 'ordens%', 3, 2)) AS token
    FROM workbooks
    JOIN (VALUES ('positivador'), ('ordens_rf'), ('ordens_rv'), ('saldo')) kinds (kind)
        ON nome_arquivo GLOB (kind || '_*_*.xlsx')
)
