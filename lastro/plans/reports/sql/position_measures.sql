-- The position measures of both monthly reports; office rows have whole_office set.
SELECT
    date_trunc('month', data_posicao)::DATE AS data_referencia,
    codigo_assessor,
    grouping(codigo_assessor) = 1 AS whole_office,
    sum(coalesce(COLUMNS('^(net|captacao|resgate|receita)_.*'), 0))::DECIMAL(30,4) AS "\0",
    count(*) FILTER (ativou_em_m = 'Sim') AS clientes_novos,
    count(*) FILTER (evadiu_em_m = 'Sim') AS clientes_perdidos,
    count(*) - count(sexo) AS clientes_pj,
    count(sexo) AS clientes_pf
FROM (
    SELECT
        data_posicao, codigo_assessor, ativou_em_m, evadiu_em_m, sexo,
        net_em_m AS net_total,
        COLUMNS('^net_[^e]'),
        COLUMNS('^(captacao_bruta|resgate|captacao_liquida)_em_m$') AS "\1_total",
        COLUMNS('^captacao_[a-z]+$') AS "\0_total",
        receita_no_mes AS receita_bruta_total,
        COLUMNS('^receita_(bovespa|futuros|rf_.*|aluguel)$') AS "\0_total",
        receita_complemento_pacote_corretagem AS receita_complemento_total
    FROM tb_positivador
)
GROUP BY GROUPING SETS ((data_referencia, codigo_assessor), (data_referencia))
