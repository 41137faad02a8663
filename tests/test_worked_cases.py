"""Test queries against hand-calculated results, covering ties, nulls and boundary values.

Text tables consist of a header line followed by one line per row, with ``-`` for null.
"""

from __future__ import annotations

import shlex
from decimal import Decimal
from numbers import Number

import pytest

from lastro.catalog import get_all_queries
from tests.builders import delivery, write_tables
from tests.compare import ALL_TABLES

QUERIES = get_all_queries()
COLUMNS = {table.name: table.columns for table in ALL_TABLES}


def parse_text_table(text: str) -> list[dict]:
    columns, *rows = map(shlex.split, text.strip().splitlines())
    return [
        {c: None if v == "-" else v for c, v in zip(columns, row, strict=True)}
        for row in rows
    ]


class Case:
    def __init__(self, spark, folder):
        self._spark, self._folder = spark, folder

    def given(self, **tables: str | list[dict]) -> None:
        def cast_rows(table: str, rows: str | list[dict]) -> list[dict]:
            bigint_cols = {
                column for column, dtype in COLUMNS[table].items() if dtype == "bigint"
            }
            rows = parse_text_table(rows) if isinstance(rows, str) else rows
            return [
                {c: int(v) if v and c in bigint_cols else v for c, v in row.items()}
                for row in rows
            ]

        write_tables(
            self._folder,
            **{name: cast_rows(name, rows) for name, rows in tables.items()},
        )

    def expect(
        self, query_name: str, expected_table: str, where: str = "true", **options
    ) -> None:
        """Assert that the filtered query result matches ``expected_table``.

        Only the columns in ``expected_table`` are compared, and the result is sorted by them.
        """
        expected = parse_text_table(expected_table)
        result_df = QUERIES[query_name](
            self._spark, str(self._folder), **options
        ).filter(where)
        actual = result_df.select(*expected[0]).orderBy(*expected[0]).collect()
        assert [
            {c: self._shown(v) for c, v in row.asDict().items()} for row in actual
        ] == expected

    @staticmethod
    def _shown(value: object) -> str | None:
        if isinstance(value, Number) and not isinstance(value, bool):
            return f"{round(Decimal(value), 6).normalize():f}"
        return None if value is None else str(value)


@pytest.fixture
def case(spark, tmp_path) -> Case:
    return Case(spark.newSession(), tmp_path)


def test_masked_reports_and_chart_breakdowns(case):
    case.given(
        tb_positivador="""
            codigo_assessor data_posicao sexo net_em_m net_fundos receita_futuros captacao_ted
            A2              2024-11-30   F    12345.67 999        9               -1234.5
            A10             2024-11-30   -    -0.001   9          9               99
            -               -            F    99.996   0          99              -
        """,
        tb_ordens_rf="codigo_assessor data_ordem volume\nA2 2024-11-01 -99\nA10 2024-10-01 5",
    )
    masked_template = """
        data_referencia codigo_assessor {}
        0               0               -0.**
        0               1               12***.**
        1               2               10*.**
    """
    case.expect("masked_advisor_report", masked_template.format("net_total"))
    case.expect("masked_position_export", masked_template.format("net_em_m"))
    chart_header = "codigo_assessor categoria valor_log valor_masked\n"
    nonzero_segments = {
        "revenue": "0 FUTUROS 1 9.**\n1 FUTUROS 1 9.**\n2 FUTUROS 2 99.**",
        "custody": "0 FUNDOS 1 9.**\n1 FUNDOS 3 99*.**",
        "inflow": "0 TED 2 99.**\n1 TED 0 -12**.**",
    }
    for name, segments in nonzero_segments.items():
        case.expect(
            f"{name}_breakdown", chart_header + segments, where="valor_masked != '0'"
        )
    case.expect("volume_breakdown", chart_header + "1 'RENDA FIXA' 2 99.**")
    case.expect(
        "client_mix_breakdown",
        """
        codigo_assessor categoria         valor_log valor_masked
        0               'PESSOA JURÍDICA' 0.30103   1*
        1               'PESSOA FÍSICA'   0.30103   1*
        2               'PESSOA FÍSICA'   0.30103   1*
        """,
    )
    case.expect(
        "rank_by_stacked_total",
        "bar_rank codigo_assessor total_log\n1 1 0\n2 2 0\n3 0 2",
        where="chart = 'inflow'",
    )


def test_chart_breaks_ties_at_top_n_cutoff(case):
    top_rows = "".join(f"B{n} 2024-11-30 2 0\n" for n in range(48))
    tied_rows = "A1 2024-11-30 1 1\nA2 2024-11-30 1 2\n- 2024-11-30 1 3\nA3 2024-10-31 1 4\nA0 - 1 5"
    header = "codigo_assessor data_posicao receita_no_mes receita_bovespa\n"
    case.given(tb_positivador=header + top_rows + tied_rows)
    case.expect(
        "revenue_breakdown", "codigo_assessor valor\n1 1\n3 4", where="valor > 0"
    )


def test_reconciliation_and_data_quality_audits(case):
    case.given(
        tb_positivador="""
            codigo_cliente codigo_assessor data_posicao net_em_m_1 net_em_m net_fundos
            1              A1              2024-08-31   -          10       10
            1              A1              2024-10-31   10         20       25
            1              A1              2024-11-30   20         30       -
            1              A1              2024-11-30   21         -        4
        """,
        tb_ordens_rf="""
            codigo_cliente codigo_assessor data_ordem volume
            2              A1              2024-11-05 -40
            2              A1              2024-11-05 -40
            3              A9              2024-11-05 50
            -              -               2024-11-05 -
        """,
        tb_saldo="codigo_cliente nome_cliente\n3 ''\n1 -",
    )
    case.expect(
        "advisor_office_reconciliation",
        """
        measure           office_value advisor_sum unassigned_rows unassigned_amount netting_effect
        volume_operado_rf 30           80          2               50                -100
        """,
        where="office_value != 0",
    )
    case.expect(
        "totals_versus_parts",
        """
        data_referencia row_count mismatches gap_sum max_abs_gap
        2024-08-01      1         0          0       0
        2024-10-01      1         1          -5      5
        2024-11-01      2         2          26      30
        """,
        where="check_name = 'custody'",
    )
    case.expect(
        "custody_continuity",
        """
        data_referencia previous_month problem  opening previous_close difference
        2024-10-01      2024-08-01     gap      10      10             0
        2024-11-01      2024-10-01     mismatch 21      20             1
        """,
    )
    case.expect(
        "repeated_rows_audit",
        "table_name first_id last_id copies excess_amount\ntb_ordens_rf 1 2 2 -40",
    )
    case.expect(
        "unmatched_accounts",
        """
        codigo_cliente reason      position_rows balance_rows rf_rows gross_volume
        1              no_name     4             1            0       0
        2              neither     0             0            2       80
        3              no_position 0             1            1       50
        """,
    )


def test_client_portfolio_analytics(case):
    case.given(tb_positivador="""
            codigo_cliente codigo_assessor data_posicao net_em_m captacao_liquida_em_m ativou_em_m
            1              A1              2024-10-31   100      50                    Sim
            1              A1              2024-11-30   130      20                    -
            2              A1              2024-10-31   40       -                     Sim
            2              A2              2024-11-30   400      -                     -
            3              A1              2024-10-31   7        -                     Sim
            4              A1              2024-11-29   9        -                     Sim
            4              -               2024-11-30   5        -                     -
        """)
    case.expect(
        "advisor_custody_bridge",
        """
        codigo_assessor opening departed transferred_out arrived transferred_in net_inflow market
        -               0       0        0               5       0              0          0
        A1              147     7        40              0       0              20         10
        A2              0       0        0               0       400            0          0
        """,
    )
    case.expect(
        "cohort_retention",
        """
        cohort_month months_since cohort_size retained retention net_total
        2024-10-01   0            3           3        1         147
        2024-10-01   1            3           2        0.666667  530
        """,
    )
    case.expect(
        "money_weighted_return", "codigo_cliente months monthly_growth\n1 1 1.1\n2 1 -"
    )
    case.expect(
        "advisor_assignment_history",
        """
        codigo_cliente valid_from valid_to   codigo_assessor months_seen
        1              2024-10-01 -          A1              2
        2              2024-10-01 2024-11-01 A1              1
        2              2024-11-01 -          A2              1
        3              2024-10-01 -          A1              1
        """,
    )
    case.expect(
        "custody_cube",
        "rolled_up segmento tipo_pessoa accounts net_total\n0 - PF 3 544\n7 - - 3 544",
        where="data_referencia = '2024-11-01' AND rolled_up IN (0, 7)",
    )


def test_advisor_performance(case):
    case.given(tb_positivador="""
        codigo_cliente codigo_assessor data_posicao net_em_m captacao_liquida_em_m receita_no_mes
        1              A1              2023-12-31   100      5                     1
        1              A1              2024-01-31   120      7                     2
        3              A1              2024-12-31   0        1                     4
        2              A1              2024-12-31   -        -                     4
        1              A1              2024-12-31   -        -                     2
        4              A2              2024-12-31   60       -                     10
        5              A3              2024-12-31   -1       -                     0
        """)
    case.expect(
        "advisor_trends",
        """
        data_referencia codigo_assessor net_change captacao_ytd receita_12m annual_roa revenue_rank
        2023-12-01      A1              -          5            1           0.12       1
        2024-01-01      A1              20         7            3           0.2        1
        2024-12-01      A1              -          8            12          -          1
        2024-12-01      A2              -          0            10          2          1
        2024-12-01      A3              -          0            0           -          3
        """,
    )
    case.expect(
        "top_clients_per_advisor",
        """
        codigo_assessor client_rank codigo_cliente cumulative_share
        A1              1           2              0.4
        A1              2           3              0.8
        A1              3           1              1
        A2              1           4              1
        """,
        where="data_referencia = '2024-12-01'",
    )


def test_fixed_income(case):
    orders = parse_text_table("""
        codigo_cliente codigo_assessor data_ordem data_vencimento volume taxa_cliente taxa_tmr
        1              A1              2024-11-01 2025-03-10      300    0.10         0.11
        1              A2              2024-11-20 2025-03-10      -100   0.10         0.90
        2              A2              2024-11-20 2025-03-31      100    0.14         0.19
        3              A2              2024-11-20 2024-11-20      50     -            0.20
        4              A2              2024-11-20 2025-03-31      -      0.10         0.20
    """)
    case.given(
        tb_ordens_rf=[
            {**order, "ticker": "X", "tipo_ativo": "CDB"} for order in orders
        ],
        tb_ordens_rv="""
            codigo_cliente data_ordem tipo_produto volume
            1              2024-11-02 CDB          -400
            -              -          -            1
        """,
        tb_ativos="id tipo_ativo categoria\n9 CDB Later\n2 CDB First\n1 - Nameless",
    )
    case.expect(
        "rf_maturity_ladder",
        "codigo_assessor maturity_month holdings accounts amount_due\nA2 2025-03-01 2 2 300",
    )
    case.expect(
        "rf_rate_spread",
        "order_count volume mean_taxa_cliente mean_spread median_spread\n2 400 0.11 0.02 0.03",
    )
    case.expect(
        "volume_by_asset_category",
        """
        tipo_ativo categoria order_count accounts gross_volume volume_operado
        -          -         1           0        1            1
        CDB        First     6           4        950          50
        """,
    )


def test_joins_orders_and_cash_balances_to_position_snapshots(case):
    case.given(
        tb_positivador="""
            codigo_cliente codigo_assessor data_posicao       net_em_m
            1              A1              2024-10-31         10
            1              A2              '2024-11-05 23:59' 20
            1              A3              '2024-11-05 23:59' -
        """,
        tb_saldo="codigo_cliente data_saldo d0 d1 d2 d3 saldo_total\n1 2024-11-05 5 -5 -3 9 6",
        tb_ordens_rv="""
            codigo_cliente codigo_assessor data_ordem volume
            1              A1              2024-10-30 1
            1              A1              2024-11-04 2
            1              A1              2024-11-05 -7
            1              A1              -          8
        """,
    )
    case.expect(
        "orders_as_of_snapshot",
        """
        id position_id net_em_m balance_id other_advisor
        1  -           -        -          -
        2  1           10       -          False
        3  3           -        1          True
        4  -           -        -          -
        """,
    )
    case.expect("cash_shortfalls", "first_negative_day shortfall net_em_m\n2 3 -")
    case.expect(
        "client_monthly",
        """
        data_referencia position_rows net_total rv_orders volume_operado_rv saldo_cliente_total
        2024-10-01      1             10        1         1                 0
        2024-11-01      2             20        2         5                 6
        """,
    )


def test_holdings_at_average_cost(case):
    orders = parse_text_table("""
        id data_ordem lado quantidade volume
        1  2024-09-02 V    4          -40
        3  2024-10-01 V    5          -100
        2  2024-10-01 C    10         100
        4  2024-10-09 C    5          150
        5  2024-11-01 V    12         -360
        6  2024-12-01 C    1          7
        7  2024-12-02 c    1          7
        8  2024-12-02 C    0          7
        9  2024-12-02 C    1          -
    """)
    case.given(
        tb_ordens_rv=[{**order, "codigo_cliente": 1, "ticker": "X"} for order in orders]
    )
    case.expect(
        "rv_holdings",
        """
        data_referencia held cost proceeds cost_sold uncovered
        2024-09-01      0    0    0        0         4
        2024-10-01      10   200  100      50        0
        2024-11-01      0    0    300      200       2
        2024-12-01      1    7    0        0         0
        """,
    )
