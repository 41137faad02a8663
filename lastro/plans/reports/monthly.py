"""The monthly report, by advisor (``vw_aai``) and for the whole office (``vw_escritorio``).

The report is written in SQL so that one definition serves both as a DataFrame and as a persistent
view. Its ``{table}`` placeholders accept DataFrames or view names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.feeds import ASSET_CLASSES, FEEDS, INFLOW_CHANNELS
from lastro.functions.clients import YES
from lastro.schema import ADVISOR, MONTH, TOTAL_TYPE

BY_ADVISOR = (MONTH, ADVISOR)
BY_MONTH = (MONTH,)

# Maps each report column to the position column it sums. Totals have their own source columns,
# so they may differ from the sum of their components.
POSITION_SUMS = {
    "net_total": "net_em_m",
    **{asset_class: asset_class for asset_class in ASSET_CLASSES},
    "captacao_bruta_total": "captacao_bruta_em_m",
    "resgate_total": "resgate_em_m",
    "captacao_liquida_total": "captacao_liquida_em_m",
    **{f"{channel}_total": channel for channel in INFLOW_CHANNELS},
    "receita_bruta_total": "receita_no_mes",
    "receita_bovespa_total": "receita_bovespa",
    "receita_futuros_total": "receita_futuros",
    "receita_rf_bancarios_total": "receita_rf_bancarios",
    "receita_rf_privados_total": "receita_rf_privados",
    "receita_rf_publicos_total": "receita_rf_publicos",
    "receita_aluguel_total": "receita_aluguel",
    "receita_complemento_total": "receita_complemento_pacote_corretagem",
}

# Maps each report column to a predicate on the positions it counts. A null sex means a company here.
CLIENT_COUNTS = {
    "clientes_novos": f"ativou_em_m = '{YES}'",
    "clientes_perdidos": f"evadiu_em_m = '{YES}'",
    "clientes_pj": "sexo IS NULL",
    "clientes_pf": "sexo IS NOT NULL",
}

_POSITION_MEASURES = {
    **{
        name: f"CAST(coalesce(sum({c}), 0) AS {TOTAL_TYPE})"
        for name, c in POSITION_SUMS.items()
    },
    **{name: f"count_if({condition})" for name, condition in CLIENT_COUNTS.items()},
}

_ACTIVITY_MEASURES = {
    "volume_operado_rf": "abs(sum(rf_volume))",
    "volume_operado_rv": "abs(sum(rv_volume))",
    "saldo_cliente_total": "sum(cash)",
    "saldo_cliente_medio": "try_divide(CAST(sum(cash) AS double), count(cash))",
    "balance_rows": "count(cash)",
}

MEASURES = tuple(
    name for name in _POSITION_MEASURES | _ACTIVITY_MEASURES if name != "balance_rows"
)


def build_monthly_sql(keys: Sequence[str], measures: Sequence[str] = MEASURES) -> str:
    """Build the report query grouped by ``keys``, with one row per group that has positions.

    Orders and balances share one aggregation, so the plan has two shuffles, both of partial
    aggregates, and one join whose sides are already co-partitioned.
    """
    key_cols = ", ".join(keys)
    position_aggs = ", ".join(
        f"{sql} AS {name}" for name, sql in _POSITION_MEASURES.items()
    )
    activity_aggs = ", ".join(
        f"{sql} AS {name}" for name, sql in _ACTIVITY_MEASURES.items()
    )
    select_exprs = (
        f"coalesce({m}, 0) AS {m}" if m in _ACTIVITY_MEASURES else m for m in measures
    )
    return f"""
        WITH movements ({key_cols}, rf_volume, rv_volume, cash) AS (
            SELECT {key_cols}, volume, NULL, NULL FROM {{tb_ordens_rf}}
            UNION ALL SELECT {key_cols}, NULL, volume, NULL FROM {{tb_ordens_rv}}
            UNION ALL SELECT {key_cols}, NULL, NULL, coalesce(saldo_total, 0) FROM {{tb_saldo}}
        )
        SELECT {key_cols}, {", ".join(select_exprs)}
        FROM (SELECT {key_cols}, {position_aggs} FROM {{tb_positivador}} GROUP BY {key_cols})
        LEFT JOIN (SELECT {key_cols}, {activity_aggs} FROM movements GROUP BY {key_cols}) USING ({key_cols})
    """


def advisor_monthly(
    facts: Sequence[DataFrame], measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return custody, inflow, revenue, client counts, traded volume and cash per month and advisor.

    ``facts`` are the four fact tables in the order of ``Tables.facts``. Orders and balances are
    included only if their advisor has positions in that month. Besides the published measures,
    ``measures`` accepts ``balance_rows``, the denominator of the mean balance.
    """
    return _execute_sql(build_monthly_sql(BY_ADVISOR, measures), facts)


def office_monthly(facts: Sequence[DataFrame]) -> DataFrame:
    """Return the advisor report's measures for the whole office, per month.

    This is not the sum of the advisor report: unassigned orders and balances are included, and one
    advisor's sales are netted against another's purchases.
    """
    return _execute_sql(build_monthly_sql(BY_MONTH), facts)


def position_totals(positions: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate the given position-only measures of the advisor report by month and advisor."""
    totals = (F.expr(f"{_POSITION_MEASURES[name]} AS {name}") for name in measures)
    return positions.groupBy(*BY_ADVISOR).agg(*totals)


def _execute_sql(statement: str, facts: Sequence[DataFrame]) -> DataFrame:
    tables = {feed.table.name: df for feed, df in zip(FEEDS, facts, strict=True)}
    return facts[0].sparkSession.sql(statement, **tables)
