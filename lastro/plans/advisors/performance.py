"""Advisor performance: monthly trends, revenue concentration and custody changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions.amounts import or_zero, safe_divide, total
from lastro.functions.dates import month_index
from lastro.operators.ordered import rank_rows
from lastro.plans.clients.history import client_month_window, monthly_positions
from lastro.plans.reports.monthly import position_totals
from lastro.runtime import materialize
from lastro.schema import ADVISOR, CLIENT, CUSTODY, INFLOW, MONTH, REVENUE, TOTAL_TYPE

TOP_CLIENTS = 50


def advisor_trends(positions_df: DataFrame) -> DataFrame:
    """Compute growth, YTD inflow, trailing revenue, annual ROA and revenue rank per advisor-month."""
    valid_df = positions_df.filter(F.isnotnull(MONTH) & F.isnotnull(ADVISOR))
    measures = custody_col, inflow_col, revenue_col = (
        "net_total",
        "captacao_liquida_total",
        "receita_bruta_total",
    )
    totals_df = materialize(position_totals(valid_df, measures)).withColumn(
        "lead", -F.col(revenue_col)
    )
    ranked_df = rank_rows(totals_df, [MONTH], ["lead"], "revenue_rank")

    month_window = Window.partitionBy(ADVISOR).orderBy(month_index(MONTH))
    ytd_window = Window.partitionBy(ADVISOR, F.year(MONTH)).orderBy(MONTH)
    previous_custody = F.max(custody_col).over(month_window.rangeBetween(-1, -1))
    return ranked_df.select(
        MONTH,
        ADVISOR,
        custody_col,
        revenue_col,
        (F.col(custody_col) - previous_custody).cast(TOTAL_TYPE).alias("net_change"),
        F.sum(inflow_col).over(ytd_window).cast(TOTAL_TYPE).alias("captacao_ytd"),
        F.sum(revenue_col)
        .over(month_window.rangeBetween(-11, 0))
        .cast(TOTAL_TYPE)
        .alias("receita_12m"),
        F.when(
            F.col(custody_col) > 0,
            safe_divide(12 * F.col(revenue_col), F.col(custody_col)),
        ).alias("annual_roa"),
        F.col("revenue_rank").cast("int"),
    )


def top_clients(positions_df: DataFrame, top: int = TOP_CLIENTS) -> DataFrame:
    """Return the top clients by revenue per advisor-month, with their cumulative revenue share.

    Total revenue is aggregated separately from the ranking. This lets Spark apply the ``top``
    limit within each task before the shuffle, however many clients an advisor has.
    """
    group_keys = [MONTH, ADVISOR]
    client_revenue_df = (
        positions_df.filter(
            F.isnotnull(MONTH) & F.isnotnull(ADVISOR) & F.isnotnull(CLIENT)
        )
        .groupBy(*group_keys, CLIENT)
        .agg(total(REVENUE).alias("receita"))
        .filter(F.col("receita") > 0)
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("receita"), CLIENT)
    cumulative_share = safe_divide(F.col("so_far"), F.col("whole"))
    return (
        client_revenue_df.withColumn("client_rank", F.row_number().over(rank_window))
        .filter(F.col("client_rank") <= top)
        .withColumn("so_far", F.sum("receita").over(rank_window))
        .join(
            client_revenue_df.groupBy(*group_keys).agg(F.sum("receita").alias("whole")),
            group_keys,
        )
        .select(
            *group_keys,
            "client_rank",
            CLIENT,
            "receita",
            cumulative_share.alias("cumulative_share"),
        )
    )


def custody_bridge(positions_df: DataFrame) -> DataFrame:
    """Break down each advisor's month-over-month change in custody by cause.

    Each position produces a closing entry for its own month and an opening entry for the next.
    Positions in adjacent months determine whether the client arrived, left, transferred or stayed.
    """
    custody = or_zero(CUSTODY)
    inflow = or_zero(INFLOW)

    def get_adjacent_position(offset: int) -> Column:
        position = F.struct(MONTH, ADVISOR, custody.alias(CUSTODY))
        adjacent_position = F.lead(position, offset).over(client_month_window())
        return F.when(
            adjacent_position[MONTH] == F.add_months(MONTH, offset), adjacent_position
        )

    def build_entry(
        month: Column, adjacent_position: Column, is_opening: bool
    ) -> Column:
        return F.struct(
            month.alias(MONTH),
            adjacent_position.alias("other"),
            F.lit(is_opening).alias("opens"),
        )

    entries = F.array(
        build_entry(F.col(MONTH), F.col("before"), is_opening=False),
        build_entry(F.add_months(MONTH, 1), F.col("after"), is_opening=True),
    )
    entries_df = (
        monthly_positions(positions_df, [ADVISOR, CUSTODY, INFLOW])
        .withColumns(
            {"before": get_adjacent_position(-1), "after": get_adjacent_position(1)}
        )
        .select(ADVISOR, CUSTODY, INFLOW, F.inline(entries))
    )

    is_opening = F.col("opens")
    is_closing = ~F.col("opens")
    is_unmatched = F.isnull("other")
    has_same_advisor = ~is_unmatched & F.col("other")[ADVISOR].eqNullSafe(
        F.col(ADVISOR)
    )
    is_transfer = ~is_unmatched & ~has_same_advisor
    line_items = {
        "opening": F.when(is_opening, custody),
        "departed": F.when(is_opening & is_unmatched, custody),
        "transferred_out": F.when(is_opening & is_transfer, custody),
        "arrived": F.when(is_closing & is_unmatched, custody),
        "transferred_in": F.when(is_closing & is_transfer, custody),
        "net_inflow": F.when(is_closing & has_same_advisor, inflow),
        "market": F.when(
            is_closing & has_same_advisor, custody - F.col("other")[CUSTODY] - inflow
        ),
        "closing": F.when(is_closing, custody),
    }
    bridge_df = entries_df.groupBy(MONTH, ADVISOR).agg(
        *(total(amount).alias(name) for name, amount in line_items.items())
    )
    return bridge_df.join(
        F.broadcast(_months_with_previous_month(positions_df)), MONTH, "semi"
    )


def _months_with_previous_month(positions_df: DataFrame) -> DataFrame:
    """Return the distinct months with positions in both that month and the previous one."""
    months_df = (
        positions_df.filter(F.isnotnull(CLIENT) & F.isnotnull(MONTH))
        .select(MONTH)
        .distinct()
    )
    current_and_next_month = F.explode(F.array(MONTH, F.add_months(MONTH, 1))).alias(
        MONTH
    )
    return (
        months_df.select(current_and_next_month)
        .groupBy(MONTH)
        .count()
        .filter(F.col("count") == 2)
    )
