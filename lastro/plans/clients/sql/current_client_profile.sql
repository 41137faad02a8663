SELECT DISTINCT ON (codigo_cliente)
    codigo_cliente,
    (
        SELECT nome_cliente FROM tb_saldo s
        WHERE s.codigo_cliente = p.codigo_cliente AND nome_cliente IS NOT NULL
        ORDER BY data_saldo DESC NULLS LAST, id DESC LIMIT 1
    ) AS nome_cliente,
    codigo_assessor, profissao, segmento,
    if(tipo_pessoa = 'PESSOA JURÍDICA', 'PJ', 'PF') AS tipo_pessoa,
    (
        SELECT suitability FROM tb_ordens_rv o
        WHERE o.codigo_cliente = p.codigo_cliente AND suitability IS NOT NULL
        ORDER BY data_ordem DESC NULLS LAST, id DESC LIMIT 1
    ) AS suitability,
    net_em_m, data_posicao,
    date_trunc('month', min(data_posicao) FILTER (ativou_em_m = 'Sim') OVER client)::DATE
        AS data_ativacao,
    date_trunc('month', max(data_posicao) FILTER (evadiu_em_m = 'Sim') OVER client)::DATE
        AS data_evasao
FROM tb_positivador p
WHERE codigo_cliente IS NOT NULL
WINDOW client AS (PARTITION BY codigo_cliente)
ORDER BY data_posicao DESC NULLS LAST, id DESC
