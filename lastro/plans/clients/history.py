"""Client history: month-end positions, advisor assignments and current profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lastro.feeds import SETTLEMENT_DAYS
from lastro.functions.amounts import sum_amounts, abs_net_volume, total
from lastro.functions.clients import month_if_flag_set, person_type
from lastro.operators.relational import get_latest_per_key, union_all
from lastro.schema import ADVISOR, CLIENT, CUSTODY, INFLOW, MONTH, REVENUE, TOTAL_TYPE


def monthly_positions(positions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest position per client and month, by date and then id."""
    valid_positions = positions.filter(
        F.isnotnull(CLIENT) & F.isnotnull("data_posicao")
    )
    return get_latest_per_key(
        valid_positions, [CLIENT, MONTH], ["data_posicao", "id"], columns
    )


def client_month_window() -> WindowSpec:
    """Return a window partitioned by client and ordered by month.

    Over ``monthly_positions``, partitions stay small because they have at most one row per month.
    """
    return Window.partitionBy(CLIENT).orderBy(MONTH)


def current_profiles(
    positions: DataFrame, balances: DataFrame, rv_orders: DataFrame
) -> DataFrame:
    """Return each client's latest position, name, risk profile, and activation and churn months."""
    position_struct = F.struct(
        "data_posicao",
        "id",
        ADVISOR,
        "profissao",
        "segmento",
        person_type().alias("tipo_pessoa"),
        CUSTODY,
    )
    clients = positions.filter(F.isnotnull(CLIENT)).groupBy(CLIENT)
    clients = clients.agg(
        F.max(position_struct).alias("latest"),
        F.min(month_if_flag_set("ativou_em_m")).alias("data_ativacao"),
        F.max(month_if_flag_set("evadiu_em_m")).alias("data_evasao"),
    )
    return (
        clients.join(
            _get_latest_non_null(balances, "data_saldo", "nome_cliente"), CLIENT, "left"
        )
        .join(
            _get_latest_non_null(rv_orders, "data_ordem", "suitability"), CLIENT, "left"
        )
        .select(
            CLIENT,
            "nome_cliente",
            f"latest.{ADVISOR}",
            "latest.profissao",
            "latest.segmento",
            "latest.tipo_pessoa",
            "suitability",
            f"latest.{CUSTODY}",
            "latest.data_posicao",
            "data_ativacao",
            "data_evasao",
        )
    )


def client_monthly(
    positions: DataFrame,
    rf_orders: DataFrame,
    rv_orders: DataFrame,
    balances: DataFrame,
) -> DataFrame:
    """Aggregate the four fact tables by client and month, using one shuffle and no joins."""
    keys = [CLIENT, MONTH]
    row_marker = F.lit(1)
    fact_dfs = [
        positions.select(*keys, row_marker.alias("position"), CUSTODY, INFLOW, REVENUE),
        rf_orders.select(
            *keys, row_marker.alias("rf_order"), F.col("volume").alias("rf_volume")
        ),
        rv_orders.select(
            *keys, row_marker.alias("rv_order"), F.col("volume").alias("rv_volume")
        ),
        balances.select(*keys, "saldo_total"),
    ]
    return (
        union_all(fact_dfs)
        .filter(F.isnotnull(CLIENT) & F.isnotnull(MONTH))
        .groupBy(*keys)
        .agg(
            F.count("position").alias("position_rows"),
            total(CUSTODY).alias("net_total"),
            total(INFLOW).alias("captacao_liquida_total"),
            total(REVENUE).alias("receita_bruta_total"),
            F.count("rf_order").alias("rf_orders"),
            F.count("rv_order").alias("rv_orders"),
            abs_net_volume("rf_volume").alias("volume_operado_rf"),
            abs_net_volume("rv_volume").alias("volume_operado_rv"),
            total("saldo_total").alias("saldo_cliente_total"),
        )
    )


def assignment_periods(positions: DataFrame) -> DataFrame:
    """Return the validity periods of each client's advisor assignments (SCD Type 2).

    Months without an advisor do not close a period.
    """
    assignments = monthly_positions(positions, [ADVISOR]).filter(F.isnotnull(ADVISOR))
    advisor_changed = ~F.col(ADVISOR).eqNullSafe(
        F.lag(ADVISOR).over(client_month_window())
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy(CLIENT).orderBy("valid_from")
    )
    return (
        assignments.withColumn("start", F.when(advisor_changed, F.col(MONTH)))
        .withColumn("valid_from", F.max("start").over(client_month_window()))
        .groupBy(CLIENT, "valid_from", ADVISOR)
        .agg(F.max(MONTH).alias("last_seen"), F.count("*").alias("months_seen"))
        .withColumn("valid_to", next_start)
        .select(CLIENT, "valid_from", "valid_to", ADVISOR, "last_seen", "months_seen")
    )


def cash_shortfalls(balances: DataFrame, positions: DataFrame) -> DataFrame:
    """Return month-end balances projected to go negative within three days, with custody values."""
    projections = [
        sum_amounts(SETTLEMENT_DAYS[: day + 1]) for day in range(len(SETTLEMENT_DAYS))
    ]
    negative_days = (
        F.when(balance < 0, day) for day, balance in enumerate(projections)
    )
    projected_balances = balances.filter(
        F.isnotnull(CLIENT) & F.isnotnull("data_saldo")
    ).withColumns(
        {
            "first_negative_day": F.coalesce(*negative_days),
            "shortfall": (-F.least(*projections)).cast(TOTAL_TYPE),
        }
    )
    detail_columns = ["nome_cliente", ADVISOR, "first_negative_day", "shortfall"]
    return (
        get_latest_per_key(
            projected_balances, [CLIENT, MONTH], ["data_saldo", "id"], detail_columns
        )
        .filter(F.isnotnull("first_negative_day"))
        .join(monthly_positions(positions, [CUSTODY]), [CLIENT, MONTH], "left")
        .select(CLIENT, "data_saldo", *detail_columns, CUSTODY)
    )


def _get_latest_non_null(df: DataFrame, date_column: str, column: str) -> DataFrame:
    non_null_df = df.filter(F.isnotnull(CLIENT) & F.isnotnull(column))
    return get_latest_per_key(
        non_null_df, [CLIENT], [date_column, "id"], [column]
    ).select(CLIENT, column)
