-- The rows of all five breakdowns.
WITH measures AS MATERIALIZED {{coded_measures}},
charts (chart, ranked_by, parts, labels) AS (
    VALUES
    ('revenue', ['receita_bruta_total'],
        ['receita_bovespa_total', 'receita_futuros_total', 'receita_rf_bancarios_total',
         'receita_rf_privados_total', 'receita_rf_publicos_total', 'receita_aluguel_total',
         'receita_complemento_total'],
        ['BOVESPA', 'FUTUROS', 'RF BANCÁRIOS', 'RF PRIVADOS', 'RF PÚBLICOS', 'ALUGUEL',
         'COMPLEMENTO']),
    ('custody', ['net_total'],
        ['net_renda_fixa', 'net_fundos_imobiliarios', 'net_renda_variavel', 'net_fundos',
         'net_financeiro', 'net_previdencia', 'net_outros'],
        ['RF', 'FII', 'RV', 'FUNDOS', 'FINANCEIRO', 'PREVIDÊNCIA', 'OUTROS']),
    ('inflow', ['captacao_liquida_total'],
        ['captacao_ted_total', 'captacao_st_total', 'captacao_ota_total', 'captacao_rf_total',
         'captacao_td_total', 'captacao_prev_total'],
        ['TED', 'ST', 'OTA', 'RF', 'TD', 'PREV']),
    ('client_mix', ['clientes_pf', 'clientes_pj'],
        ['clientes_pf', 'clientes_pj'], ['PESSOA FÍSICA', 'PESSOA JURÍDICA']),
    ('volume', ['volume_operado_rf', 'volume_operado_rv'],
        ['volume_operado_rf', 'volume_operado_rv'], ['RENDA FIXA', 'RENDA VARIÁVEL'])
),
best AS (
    SELECT chart, parts, labels, month_code, advisor_code
    FROM charts JOIN measures ON list_contains(ranked_by, measure)
    GROUP BY chart, parts, labels, month_code, advisor_code
    QUALIFY row_number()
        OVER (PARTITION BY chart ORDER BY sum(amount) DESC, month_code, advisor_code) <= 50
)
SELECT
    chart,
    advisor_code::VARCHAR AS codigo_assessor,
    labels[list_position(parts, measure)] AS categoria,
    amount::DECIMAL(30,4) AS valor,
    log10(greatest(amount, 0)::DOUBLE + 1) AS valor_log,
    masked AS valor_masked
FROM best JOIN measures USING (month_code, advisor_code)
WHERE list_contains(parts, measure) AND (amount > 0 OR chart NOT IN ('client_mix', 'volume'))
