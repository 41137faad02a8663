"""Reconciliation of reported totals against their components."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.feeds import (
    ASSET_CLASSES,
    INFLOW_CHANNELS,
    REVENUE_SOURCES,
    SETTLEMENT_DAYS,
)
from lastro.functions.amounts import sum_amounts, or_zero, total
from lastro.operators.relational import build_variant_structs, union_all
from lastro.schema import ADVISOR, CUSTODY, INFLOW, MONTH, REVENUE, TOTAL_TYPE

# Each check compares a total with the sum of its components.
_POSITION_CHECKS = {
    "custody": (CUSTODY, ASSET_CLASSES),
    "revenue": (REVENUE, REVENUE_SOURCES),
    "channels": (INFLOW, INFLOW_CHANNELS),
    "net_inflow": (INFLOW, ("captacao_bruta_em_m", "resgate_em_m")),
}
_BALANCE_CHECKS = {"cash": ("saldo_total", SETTLEMENT_DAYS)}


def advisor_office_reconciliation(
    positions_df: DataFrame,
    rf_orders_df: DataFrame,
    rv_orders_df: DataFrame,
    balances_df: DataFrame,
) -> DataFrame:
    """Reconcile the office total against the sum of advisor totals, per month and measure.

    Part of the difference comes from rows whose advisor has no positions that month. The rest is
    netting: one report takes the absolute volume per advisor, while the other takes it per month.
    """
    sources = {
        "volume_operado_rf": (rf_orders_df, "volume", F.abs),
        "volume_operado_rv": (rv_orders_df, "volume", F.abs),
        "saldo_cliente_total": (balances_df, "saldo_total", F.positive),
    }
    source_dfs = [
        positions_df.select(MONTH, ADVISOR, F.lit(True).alias("has_positions"))
    ]
    advisor_aggs = [(F.count("has_positions") > 0).alias("has_positions")]
    monthly_aggs = {}
    is_assigned = F.col("has_positions") & F.isnotnull(ADVISOR)
    for measure, (df, amount_col, report_transform) in sources.items():
        source_dfs.append(df.select(MONTH, ADVISOR, or_zero(amount_col).alias(measure)))
        advisor_aggs += F.sum(measure).alias(measure), F.count(measure).alias(
            f"{measure}_rows"
        )
        monthly_aggs[measure] = (
            report_transform(total(measure)).alias("office_value"),
            total(F.when(is_assigned, report_transform(measure))).alias("advisor_sum"),
            or_zero(F.sum(F.when(~is_assigned, F.col(f"{measure}_rows")))).alias(
                "unassigned_rows"
            ),
            total(F.when(~is_assigned, F.col(measure))).alias("unassigned_amount"),
        )
    netting_effect = (
        F.col("office_value") - F.col("advisor_sum") - F.col("unassigned_amount")
    )
    return (
        union_all(source_dfs)
        .filter(F.isnotnull(MONTH))
        .groupBy(MONTH, ADVISOR)
        .agg(*advisor_aggs)
        .groupBy(MONTH)
        .agg(
            F.max("has_positions").alias("shown"),
            build_variant_structs("measure", monthly_aggs).alias("all"),
        )
        .filter("shown")
        .select(MONTH, F.inline("all"))
        .withColumn("netting_effect", netting_effect.cast(TOTAL_TYPE))
    )


def totals_versus_parts(positions_df: DataFrame, balances_df: DataFrame) -> DataFrame:
    """Summarize discrepancies between totals and their components per check, month and advisor."""
    return _aggregate_discrepancies(positions_df, _POSITION_CHECKS).unionByName(
        _aggregate_discrepancies(balances_df, _BALANCE_CHECKS)
    )


def _aggregate_discrepancies(
    df: DataFrame, checks: Mapping[str, tuple[str, Sequence[str]]]
) -> DataFrame:
    discrepancies = {
        name: or_zero(total_col) - sum_amounts(component_cols)
        for name, (total_col, component_cols) in checks.items()
    }
    metrics = {
        name: (
            F.count("*").alias("row_count"),
            F.count_if(F.col(name) != 0).alias("mismatches"),
            total(name).alias("gap_sum"),
            F.max(F.abs(name)).cast(TOTAL_TYPE).alias("max_abs_gap"),
        )
        for name in checks
    }
    return (
        df.withColumns(discrepancies)
        .groupBy(MONTH, ADVISOR)
        .agg(build_variant_structs("check_name", metrics).alias("checks"))
        .select(MONTH, ADVISOR, F.inline("checks"))
        .select(
            "check_name",
            MONTH,
            ADVISOR,
            "row_count",
            "mismatches",
            "gap_sum",
            "max_abs_gap",
        )
    )
