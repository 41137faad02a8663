SELECT month_code AS data_referencia, advisor_code AS codigo_assessor,
       * EXCLUDE (month_code, advisor_code)
FROM (SELECT * EXCLUDE (amount) FROM {{coded_measures}})
PIVOT (any_value(masked) FOR measure IN (
    net_total, net_renda_fixa, net_fundos_imobiliarios, net_renda_variavel, net_fundos,
    net_financeiro, net_previdencia, net_outros, captacao_bruta_total, resgate_total,
    captacao_liquida_total, captacao_ted_total, captacao_st_total, captacao_ota_total,
    captacao_rf_total, captacao_td_total, captacao_prev_total, receita_bruta_total,
    receita_bovespa_total, receita_futuros_total, receita_rf_bancarios_total,
    receita_rf_privados_total, receita_rf_publicos_total, receita_aluguel_total,
    receita_complemento_total, clientes_novos, clientes_perdidos, clientes_pj, clientes_pf,
    volume_operado_rf, volume_operado_rv, saldo_cliente_total, saldo_cliente_medio
))
