"""Record-level checks for duplicate rows, custody continuity and unmatched accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.feeds import Feed
from lastro.functions.amounts import or_zero, total
from lastro.functions.dates import month_start, calendar_months_between
from lastro.operators.relational import union_all
from lastro.plans.clients.history import client_month_window, monthly_positions
from lastro.schema import CLIENT, CUSTODY, MONTH, TOTAL_TYPE


def find_duplicate_rows(df: DataFrame, feed: Feed) -> DataFrame:
    """Find groups of rows that differ only by ID, with the excess amount they add to reports."""
    excess_amount = (F.col("copies") - 1).cast("decimal(17,0)") * or_zero(feed.amount)
    return (
        df.groupBy(*feed.columns)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
        .select(
            F.lit(feed.table.name).alias("table_name"),
            "first_id",
            "last_id",
            "copies",
            month_start(feed.dated_by).alias(MONTH),
            CLIENT,
            excess_amount.cast(TOTAL_TYPE).alias("excess_amount"),
        )
    )


def custody_continuity(positions_df: DataFrame) -> DataFrame:
    """Find positions that follow a missing month or whose opening differs from the previous close."""
    lagged_df = monthly_positions(positions_df, [CUSTODY, "net_em_m_1"]).withColumns(
        {
            "previous_month": F.lag(MONTH).over(client_month_window()),
            "previous_close": F.lag(CUSTODY).over(client_month_window()),
        }
    )
    difference = F.col("net_em_m_1") - F.col("previous_close")
    has_gap = calendar_months_between("previous_month", MONTH) > 1
    return lagged_df.select(
        CLIENT,
        MONTH,
        "previous_month",
        F.when(has_gap, "gap").when(difference != 0, "mismatch").alias("problem"),
        F.col("net_em_m_1").alias("opening"),
        "previous_close",
        difference.cast(TOTAL_TYPE).alias("difference"),
    ).filter(F.isnotnull("problem"))


def unmatched_accounts(
    positions_df: DataFrame,
    rf_orders_df: DataFrame,
    rv_orders_df: DataFrame,
    balances_df: DataFrame,
) -> DataFrame:
    """Find accounts excluded from the client report because they have no position or no name."""
    sources = {
        "position_rows": positions_df.select(CLIENT),
        "balance_rows": balances_df.select(
            CLIENT, F.isnotnull("nome_cliente").alias("named")
        ),
        "rf_rows": rf_orders_df.select(CLIENT, "volume"),
        "rv_rows": rv_orders_df.select(CLIENT, "volume"),
    }
    accounts_df = (
        union_all(
            df.withColumn(count_col, F.lit(1)) for count_col, df in sources.items()
        )
        .filter(F.isnotnull(CLIENT))
        .groupBy(CLIENT)
        .agg(
            *(F.count(count_col).alias(count_col) for count_col in sources),
            total(F.abs("volume")).alias("gross_volume"),
            F.count_if("named").alias("names"),
        )
    )
    no_position = F.col("position_rows") == 0
    no_name = F.col("names") == 0
    reason = (
        F.when(no_position & no_name, "neither")
        .when(no_position, "no_position")
        .otherwise("no_name")
    )
    return accounts_df.filter(no_position | no_name).select(
        CLIENT, reason.alias("reason"), *sources, "gross_volume"
    )
