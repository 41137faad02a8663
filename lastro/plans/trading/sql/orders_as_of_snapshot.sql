WITH positions AS (
    SELECT DISTINCT ON (codigo_cliente, day) *, data_posicao::DATE AS day
    FROM tb_positivador WHERE data_posicao IS NOT NULL ORDER BY data_posicao DESC, id DESC
),
balances AS (
    SELECT DISTINCT ON (codigo_cliente, data_saldo) *
    FROM tb_saldo WHERE data_saldo IS NOT NULL ORDER BY id DESC
)
SELECT o.id, o.codigo_cliente, data_ordem, volume, p.id AS position_id,
       p.codigo_assessor AS advisor_of_record, net_em_m, b.id AS balance_id, saldo_total,
       o.codigo_assessor <> p.codigo_assessor AS other_advisor
FROM tb_ordens_rv o
ASOF LEFT JOIN positions p ON o.codigo_cliente = p.codigo_cliente AND data_ordem >= p.day
ASOF LEFT JOIN balances b ON o.codigo_cliente = b.codigo_cliente AND data_ordem >= data_saldo
