WITH positions AS {{load_positions}},
rf_orders AS {{load_rf_orders}},
rv_orders AS {{load_rv_orders}},
balances AS {{load_balances}}
FROM (
    WITH tb_positivador AS (SELECT 0 AS id, * FROM positions),
    tb_ordens_rf AS (SELECT 0 AS id, * FROM rf_orders),
    tb_ordens_rv AS (SELECT 0 AS id, * FROM rv_orders),
    tb_saldo AS (SELECT 0 AS id, * FROM balances)
    FROM {{advisor_monthly}}
)
