SELECT DISTINCT ON (nome_arquivo) nome_arquivo, epoch_us(ultima_modificacao) AS recorded
FROM tb_rastreamento_arquivos
ORDER BY id
