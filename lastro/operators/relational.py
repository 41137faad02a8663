"""Helpers for unions, deduplication, joins and aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls sort first), with the given columns.

    Uses an aggregate instead of a window, so each task shuffles only one row per key.
    """
    latest = F.max(F.struct(*dict.fromkeys([*order_by, *columns])))
    return df.groupBy(*keys).agg(latest.alias("latest")).select(*keys, "latest.*")


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` using null-safe equality on the join keys.

    If the lookup is too large to broadcast, Spark reshuffles both sides of a null-safe join,
    even a side that was just grouped by the same keys. That plan shape lets adaptive query
    execution (AQE) split skewed keys.
    """
    lookup_keys = {key: f"lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(lookup_key))
        for key, lookup_key in lookup_keys.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(lookup_keys), join_conditions, how
    ).drop(*lookup_keys.values())


def build_variant_structs(
    label_field: str, variants: Mapping[str, Sequence[Column]]
) -> Column:
    """Build an array for ``inline`` with one struct per variant and its name in ``label_field``.

    This lets a single aggregation compute the same metrics for many columns or checks.
    """
    return F.array(
        *(
            F.struct(F.lit(name).alias(label_field), *fields)
            for name, fields in variants.items()
        )
    )
