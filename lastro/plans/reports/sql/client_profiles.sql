SELECT DISTINCT
    codigo_cliente, nome_cliente, profissao, sexo, segmento,
    data_nascimento::DATE AS data_nascimento,
    suitability,
    date_trunc('month', data_cadastro)::DATE AS data_cadastro,
    if(ativou_em_m = 'Sim', date_trunc('month', data_posicao)::DATE, NULL) AS data_ativacao,
    data_ativacao_300k,
    if(evadiu_em_m = 'Sim', date_trunc('month', data_posicao)::DATE, NULL) AS data_evasao,
    aplicacao_financeira_declarada_ajustada AS patrimonio_declarado,
    if(tipo_pessoa = 'PESSOA JURÍDICA', 'PJ', 'PF') AS tipo_pessoa,
    p.codigo_assessor
FROM tb_positivador p
JOIN tb_saldo USING (codigo_cliente)
LEFT JOIN tb_ordens_rv USING (codigo_cliente)
LEFT JOIN {{first_milestone_month}} USING (codigo_cliente)
WHERE nome_cliente IS NOT NULL
