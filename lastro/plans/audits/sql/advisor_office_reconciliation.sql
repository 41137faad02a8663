WITH reported AS (
    SELECT data_referencia, measure,
           sum(value) FILTER (whole_office)::DECIMAL(30,4) AS office_value,
           sum(value) FILTER (NOT whole_office)::DECIMAL(30,4) AS advisor_sum
    FROM {{monthly_measures}}
    UNPIVOT (value FOR measure IN (volume_operado_rf, volume_operado_rv, saldo_cliente_total))
    WHERE data_referencia IS NOT NULL
    GROUP BY ALL
),
facts AS {{fact_rows}},
unassigned AS (
    SELECT data_referencia, count(*) AS n, sum(amount) AS amount,
           if(table_name = 'tb_saldo', 'saldo_cliente_total', 'volume_operado_' || table_name[-2:])
               AS measure
    FROM facts
    ANTI JOIN (FROM facts WHERE table_name = 'tb_positivador') p
        USING (data_referencia, codigo_assessor)
    WHERE table_name <> 'tb_positivador'
    GROUP BY ALL
)
SELECT reported.*, coalesce(n, 0) AS unassigned_rows,
       coalesce(amount, 0)::DECIMAL(30,4) AS unassigned_amount,
       (office_value - advisor_sum - unassigned_amount)::DECIMAL(30,4) AS netting_effect
FROM reported LEFT JOIN unassigned USING (data_referencia, measure)
