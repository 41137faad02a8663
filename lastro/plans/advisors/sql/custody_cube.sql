SELECT data_referencia, grouping(segmento, tipo_pessoa, profissao)::INTEGER AS rolled_up,
       segmento, tipo_pessoa, profissao, count(DISTINCT codigo_cliente) AS accounts,
       coalesce(sum(net_em_m), 0)::DECIMAL(30,4) AS net_total,
       coalesce(sum(receita_no_mes), 0)::DECIMAL(30,4) AS receita_bruta_total
FROM (
    SELECT * REPLACE (if(tipo_pessoa = 'PESSOA JURÍDICA', 'PJ', 'PF') AS tipo_pessoa),
           date_trunc('month', data_posicao)::DATE AS data_referencia
    FROM tb_positivador
    WHERE data_posicao IS NOT NULL
)
GROUP BY data_referencia, CUBE (segmento, tipo_pessoa, profissao)
