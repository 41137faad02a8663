"""Client returns on assets under custody, net of deposits and withdrawals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.amounts import or_zero
from lastro.functions.dates import month_index
from lastro.plans.clients.history import monthly_positions
from lastro.schema import CLIENT, CUSTODY, INFLOW, MONTH

# Bisection bounds for the monthly growth factor (-50% to +100% per month).
LOWEST, HIGHEST = 0.5, 2.0
_BISECTION_ITERATIONS = 44


def money_weighted_return(positions: DataFrame) -> DataFrame:
    """Compute each client's internal rate of return between the first and last custody values.

    ``monthly_growth`` is the factor at which the opening custody and the later inflows compound
    to the closing custody: 1.01 is 1% a month. It is null if the bounds do not bracket the root.
    Each client's history is collected into one map, which has at most one entry per month.
    """
    month = month_index(MONTH).alias("month")
    valuation = F.when(
        F.isnotnull(CUSTODY), F.struct(month, F.col(CUSTODY).alias("value"))
    )
    periods = (
        monthly_positions(positions, [CUSTODY, INFLOW])
        .groupBy(CLIENT)
        .agg(
            F.min(valuation).alias("opening"),
            F.max(valuation).alias("closing"),
            F.map_from_entries(F.collect_list(F.struct(month, INFLOW))).alias(
                "inflows"
            ),
        )
        .filter(F.col("closing.month") > F.col("opening.month"))
    )
    return periods.withColumn("flows", _cash_flows()).select(
        CLIENT,
        (F.col("closing.month") - F.col("opening.month")).alias("months"),
        F.col("opening.value").alias("opening"),
        F.col("closing.value").alias("closing"),
        _bisect().alias("monthly_growth"),
    )


def _cash_flows() -> Column:
    """Build the array of monthly cash flows: the opening value, then each month's inflow.

    The closing value is subtracted from the last month's inflow.
    """
    first_month = F.col("opening.month")
    last_month = F.col("closing.month")

    def get_cash_flow(month: Column) -> Column:
        inflow = or_zero(F.try_element_at("inflows", month))
        amount = (
            F.when(month == first_month, F.col("opening.value"))
            .when(month == last_month, inflow - F.col("closing.value"))
            .otherwise(inflow)
        )
        # Scale to integers, which are exact as doubles, so a root exactly on a bound is detected.
        return (amount * 10_000).cast("double")

    return F.transform(F.sequence(first_month, last_month), get_cash_flow)


def _net_future_value(growth: Column) -> Column:
    """Return the end-of-period value of the cash flows compounded at ``growth``."""
    return F.aggregate(
        "flows", F.lit(0.0), lambda balance, flow: balance * growth + flow
    )


def _bisect() -> Column:
    def update_lower_bound(low: Column, width: Column) -> Column:
        return F.when(_net_future_value(low + width) < 0, low + width).otherwise(low)

    widths = [
        (HIGHEST - LOWEST) / 2**step for step in range(1, _BISECTION_ITERATIONS + 1)
    ]
    is_bracketed = (_net_future_value(F.lit(LOWEST)) < 0) & (
        _net_future_value(F.lit(HIGHEST)) > 0
    )
    return F.when(
        is_bracketed, F.aggregate(F.lit(widths), F.lit(LOWEST), update_lower_bound)
    )
