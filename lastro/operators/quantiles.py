"""Medians and percentiles for groups too large to fit in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.ordered import BlockedWindow, running_sum
from lastro.operators.relational import join_null_safe
from lastro.runtime import materialize

# Below this magnitude, an amount with four decimal places round-trips exactly through a double.
_EXACT_DOUBLE_LIMIT = 10**11


def exact_median(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, count: str
) -> DataFrame:
    """Compute each group's exact ``median`` from a histogram of distinct values and their counts."""
    group_sizes_df = histogram_df.groupBy(*keys).agg(F.sum(count).alias("size"))
    window = BlockedWindow.by(
        histogram_df.select(*keys, value_col, count), keys, [value_col]
    )
    cumulative_df = join_null_safe(
        window.with_running(through=running_sum(count)).rows,
        group_sizes_df,
        keys,
        "inner",
    )
    preceding_count = F.col("through") - F.col(count)
    middle_values_df = cumulative_df.filter(
        F.col("size").between(2 * preceding_count, 2 * F.col("through"))
    )
    return middle_values_df.groupBy(*keys).agg(
        F.avg(value_col).cast("double").alias("median")
    )


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    percentiles: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    """Compute each group's ``row_count`` and percentile columns, with rank error at most 1/accuracy.

    Every percentile is an actual value from its group. Spark's sketch stores doubles, which lose
    precision for very large amounts, so those percentiles are looked up again in the input.
    """
    amount_double = F.col(amount_col).cast("double")
    sketch = F.percentile_approx(amount_double, list(percentiles.values()), accuracy)
    estimates_df = materialize(
        df.groupBy(*keys).agg(
            F.count("*").alias("row_count"), sketch.alias("estimates")
        )
    )
    estimate_cols = {
        name: F.col("estimates")[index] for index, name in enumerate(percentiles)
    }

    large_amounts_df = df.filter(
        (F.col(amount_col) >= _EXACT_DOUBLE_LIMIT)
        | (F.col(amount_col) <= -_EXACT_DOUBLE_LIMIT)
    )
    exact_df = (
        join_null_safe(large_amounts_df, estimates_df, keys, "inner")
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(amount_double == estimate, F.col(amount_col))).alias(name)
                for name, estimate in estimate_cols.items()
            )
        )
    )
    amount_type = df.schema[amount_col].dataType
    return join_null_safe(estimates_df, exact_df, keys).select(
        *keys,
        "row_count",
        *(
            F.coalesce(name, estimate.try_cast(amount_type)).alias(name)
            for name, estimate in estimate_cols.items()
        ),
    )
