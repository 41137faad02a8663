WITH compared (check_name, day, codigo_assessor, whole, parts) AS (
    SELECT 'custody', data_posicao, codigo_assessor, net_em_m, [*COLUMNS('^net_[^e]')]
    FROM tb_positivador
    UNION ALL
    SELECT 'revenue', data_posicao, codigo_assessor, receita_no_mes, [*COLUMNS('^receita_[^n]')]
    FROM tb_positivador
    UNION ALL
    SELECT 'channels', data_posicao, codigo_assessor, captacao_liquida_em_m,
           [*COLUMNS('^captacao_[a-z]+$')]
    FROM tb_positivador
    UNION ALL
    SELECT 'net_inflow', data_posicao, codigo_assessor, captacao_liquida_em_m,
           [captacao_bruta_em_m, resgate_em_m]
    FROM tb_positivador
    UNION ALL
    SELECT 'cash', data_saldo, codigo_assessor, saldo_total, [d0, d1, d2, d3] FROM tb_saldo
)
SELECT check_name, date_trunc('month', day)::DATE AS data_referencia, codigo_assessor,
       count(*) AS row_count, count(*) FILTER (gap <> 0) AS mismatches,
       sum(gap)::DECIMAL(30,4) AS gap_sum, max(abs(gap))::DECIMAL(30,4) AS max_abs_gap
FROM (SELECT *, coalesce(whole, 0) - coalesce(list_sum(parts), 0) AS gap FROM compared)
GROUP BY ALL
