-- Each client's last position row of each month.
SELECT DISTINCT ON (codigo_cliente, data_referencia) *
FROM (SELECT *, date_trunc('month', data_posicao)::DATE AS data_referencia FROM tb_positivador)
WHERE codigo_cliente IS NOT NULL AND data_posicao IS NOT NULL
ORDER BY data_posicao DESC, id DESC
