"""Datasets for five stacked bar charts of the top advisor-months."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions.amounts import sum_amounts
from lastro.functions.display import log_scale, mask_amount, mask_count
from lastro.operators.relational import join_null_safe, union_all
from lastro.schema import ADVISOR, MONTH

TOP = 50


@dataclass(frozen=True)
class Chart:
    """A chart that ranks by the sum of ``ranked_by`` and stacks ``parts``, a label-to-column map."""

    name: str
    ranked_by: tuple[str, ...]
    parts: Mapping[str, str]
    positive_only: bool = False
    mask: Callable[[str], Column] = mask_amount

    @property
    def measures(self) -> list[str]:
        """The advisor report columns that the chart requires."""
        return list(dict.fromkeys([*self.ranked_by, *self.parts.values()]))


# Each chart maps its legend labels, in stacking order, to report columns.

REVENUE = Chart(
    "revenue",
    ("receita_bruta_total",),
    {
        "BOVESPA": "receita_bovespa_total",
        "FUTUROS": "receita_futuros_total",
        "RF BANCÁRIOS": "receita_rf_bancarios_total",
        "RF PRIVADOS": "receita_rf_privados_total",
        "RF PÚBLICOS": "receita_rf_publicos_total",
        "ALUGUEL": "receita_aluguel_total",
        "COMPLEMENTO": "receita_complemento_total",
    },
)
CUSTODY = Chart(
    "custody",
    ("net_total",),
    {
        "RF": "net_renda_fixa",
        "FII": "net_fundos_imobiliarios",
        "RV": "net_renda_variavel",
        "FUNDOS": "net_fundos",
        "FINANCEIRO": "net_financeiro",
        "PREVIDÊNCIA": "net_previdencia",
        "OUTROS": "net_outros",
    },
)
INFLOW = Chart(
    "inflow",
    ("captacao_liquida_total",),
    {
        "TED": "captacao_ted_total",
        "ST": "captacao_st_total",
        "OTA": "captacao_ota_total",
        "RF": "captacao_rf_total",
        "TD": "captacao_td_total",
        "PREV": "captacao_prev_total",
    },
)
CLIENT_MIX = Chart(
    "client_mix",
    ("clientes_pf", "clientes_pj"),
    {"PESSOA FÍSICA": "clientes_pf", "PESSOA JURÍDICA": "clientes_pj"},
    positive_only=True,
    mask=mask_count,
)
VOLUME = Chart(
    "volume",
    ("volume_operado_rf", "volume_operado_rv"),
    {"RENDA FIXA": "volume_operado_rf", "RENDA VARIÁVEL": "volume_operado_rv"},
    positive_only=True,
)
CHARTS = (REVENUE, CUSTODY, INFLOW, CLIENT_MIX, VOLUME)


def top_advisor_months(report_df: DataFrame, chart: Chart, top: int = TOP) -> DataFrame:
    """Return the top report rows for a chart, breaking ties by ascending month, then advisor."""
    ranking_total = sum_amounts(chart.ranked_by)
    if chart.positive_only:
        report_df = report_df.filter(ranking_total > 0)
    order_by = ranking_total.desc(), F.asc_nulls_last(MONTH), F.asc_nulls_last(ADVISOR)
    return report_df.orderBy(*order_by).limit(top)


def breakdown(
    report_df: DataFrame, codes_df: DataFrame, chart: Chart, top: int = TOP
) -> DataFrame:
    """Return one row per bar segment with the advisor code and raw, log-scaled and masked values.

    An advisor with several top-ranked months appears once for each.
    """
    bars_df = join_null_safe(
        top_advisor_months(report_df, chart, top), codes_df, [ADVISOR], "inner"
    ).select(
        F.col("code").cast("string").alias(ADVISOR),
        *(F.col(measure).alias(label) for label, measure in chart.parts.items()),
    )
    segments_df = bars_df.unpivot(ADVISOR, None, "categoria", "valor")
    if chart.positive_only:
        segments_df = segments_df.filter(F.col("valor") > 0)
    return segments_df.withColumns(
        {"valor_log": log_scale("valor"), "valor_masked": chart.mask("valor")}
    )


def bar_order(breakdowns: Mapping[str, DataFrame]) -> DataFrame:
    """Rank each chart's advisors by stacked bar length, shortest first."""
    segments_df = union_all(
        df.withColumn("chart", F.lit(name)) for name, df in breakdowns.items()
    )
    rank_window = Window.partitionBy("chart").orderBy(
        F.round("total_log", 6), F.col(ADVISOR).cast("bigint")
    )
    return (
        segments_df.groupBy("chart", ADVISOR)
        .agg(F.sum("valor_log").alias("total_log"))
        .withColumn("bar_rank", F.row_number().over(rank_window))
    )
