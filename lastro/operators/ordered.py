"""Skew-tolerant running aggregates and ranks.

A window function processes each group in a single task. This module splits oversized groups into
contiguous blocks, evaluates the window within each block, and combines the result with the
aggregate of the preceding blocks.

Block boundaries are sampled and embedded in the plan as a literal. They affect load balancing
but never the result. A row's block ID depends only on that row, so task retries are
deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lastro import settings
from lastro.operators.relational import join_null_safe
from lastro.runtime import estimate_size_bytes

BLOCK_COLUMN = "_block"

_MAX_BLOCKS = 16_384
_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 20


class RunningAggregate(NamedTuple):
    """A running aggregate that can be computed per block and merged across blocks."""

    inside: Callable[[WindowSpec], Column]
    of_block: Column
    over_blocks: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Build a cumulative sum up to and including the current row."""
    return RunningAggregate(F.sum(value).over, F.sum(value), F.sum, _null_safe_add)


def running_count() -> RunningAggregate:
    """Build a 1-based row number within each group."""
    return running_sum(F.lit(1))


def running_max(value: Column | str) -> RunningAggregate:
    """Build a cumulative maximum up to and including the current row, ignoring nulls."""
    return RunningAggregate(F.max(value).over, F.max(value), F.max, F.greatest)


@dataclass(frozen=True, eq=False)
class BlockedWindow:
    """A window partitioned by ``keys`` and ``BLOCK_COLUMN``, sorted ascending with nulls first."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    in_cut_group: Column | None = None

    @classmethod
    def by(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> BlockedWindow:
        """Split oversized groups into blocks. Materialize ``df`` first if it is expensive."""
        sort_key = F.struct(*keys, *order_by)
        boundaries = _find_block_boundaries(df.select(sort_key.alias("place")), keys)
        if boundaries:
            return cls(
                df.withColumn(BLOCK_COLUMN, boundaries.block_of(sort_key)),
                keys,
                order_by,
                boundaries.in_cut_group,
            )
        if keys:
            return cls(df.withColumn(BLOCK_COLUMN, F.lit(0)), keys, order_by)
        # All rows fit in one block. Partition explicitly to avoid Spark's unpartitioned window warning.
        return cls(
            df.repartition(1).withColumn(BLOCK_COLUMN, F.spark_partition_id()),
            keys,
            order_by,
        )

    def within(self, **subkeys: Column) -> BlockedWindow:
        """Subdivide the groups by new key columns, which must be non-decreasing in sort order."""
        return replace(
            self, rows=self.rows.withColumns(subkeys), keys=[*self.keys, *subkeys]
        )

    def with_running(self, **aggregates: RunningAggregate) -> BlockedWindow:
        """Add one column per aggregate. Calls can be chained without shuffling the rows again."""
        running_window = (
            Window.partitionBy(*self.keys, BLOCK_COLUMN)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        df = self.rows.withColumns(
            {name: agg.inside(running_window) for name, agg in aggregates.items()}
        )
        if self.in_cut_group is None:
            return replace(self, rows=df)
        joined_df = join_null_safe(
            df, F.broadcast(self._carry(aggregates)), [*self.keys, BLOCK_COLUMN]
        )
        merged_cols = {
            name: agg.combine(F.col(name), F.col("_carry")[name])
            for name, agg in aggregates.items()
        }
        return replace(self, rows=joined_df.withColumns(merged_cols).drop("_carry"))

    def _carry(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each block after a group's first, aggregate the group's preceding blocks.

        Only one group can span a boundary, so the result has at most one row per boundary.
        """
        preceding_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = (
            agg.over_blocks(name).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        )
        return (
            self.rows.filter(self.in_cut_group)
            .groupBy(*self.keys, BLOCK_COLUMN)
            .agg(*(agg.of_block.alias(name) for name, agg in aggregates.items()))
            .withColumns(
                {
                    "_carry": F.struct(*carry_cols),
                    "earlier_blocks": F.count("*").over(preceding_window),
                }
            )
            .filter(F.col("earlier_blocks") > 0)
            .select(*self.keys, BLOCK_COLUMN, "_carry")
        )


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Assign consecutive row numbers starting at ``first``. ``order_by`` must have no ties."""
    numbered_df = (
        BlockedWindow.by(df, [], order_by).with_running(_nth=running_count()).rows
    )
    return numbered_df.withColumn(output_col, F.col("_nth") + (first - 1)).drop(
        "_nth", BLOCK_COLUMN
    )


def rank_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Rank the rows within each group, with SQL ``RANK`` semantics.

    Ties are aggregated to one row before ranking, so they cannot skew a window partition.
    """
    sort_cols = [*keys, *order_by]
    tie_counts_df = df.groupBy(*sort_cols).agg(F.count("*").alias("_tied"))
    cumulative_df = (
        BlockedWindow.by(tie_counts_df, keys, order_by)
        .with_running(_so_far=running_sum("_tied"))
        .rows
    )
    ranks_df = cumulative_df.select(
        *sort_cols, (F.col("_so_far") - F.col("_tied") + 1).alias(output_col)
    )
    return join_null_safe(df, ranks_df, sort_cols)


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)


class _BlockBoundaries(NamedTuple):
    borders: Column
    size: int
    in_cut_group: Column

    def block_of(self, sort_key: Column) -> Column:
        """Return the block ID: the number of boundaries at or before ``sort_key``.

        The binary search is a single expression. With chained columns, the optimizer would inline
        each step into the next, making planning time exponential in the number of steps.
        """

        def advance_search(offset: Column, step: Column) -> Column:
            can_advance = F.get(self.borders, offset + step - 1) <= sort_key
            return F.when(can_advance, offset + step).otherwise(offset)

        steps = [1 << bit for bit in reversed(range(self.size.bit_length()))]
        return F.aggregate(F.lit(steps), F.lit(0), advance_search)


def _find_block_boundaries(
    sort_keys_df: DataFrame, keys: Sequence[str]
) -> _BlockBoundaries | None:
    """Return sorted, evenly spaced boundaries for groups larger than a block, or None if all fit."""
    spark = sort_keys_df.sparkSession
    rows_per_block = settings.block_rows(spark)
    # Each row takes at least one byte, so an input this small fits in a block; skip sampling.
    if estimate_size_bytes(sort_keys_df) <= rows_per_block:
        return None
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_blocks = min(_BLOCKS_PER_PARTITION * shuffle_partitions, _MAX_BLOCKS)
    stride = F.col("stride")

    def hash_group_keys(sort_key: Column) -> Column:
        return F.xxhash64(F.lit(0), *(sort_key[key] for key in keys))

    def is_boundary(sort_key: Column, index: Column) -> Column:
        adjacent_hashes = [
            hash_group_keys(F.get("sample", index + step)) for step in (-stride, stride)
        ]
        return (
            (index > 0)
            & (index % stride == 0)
            & hash_group_keys(sort_key).isin(adjacent_hashes)
        )

    boundaries_json, group_hashes = (
        _sample_sort_keys(sort_keys_df, rows_per_block, max_blocks)
        .select(F.filter("sample", is_boundary).alias("borders"))
        .select(F.to_json("borders"), F.transform("borders", hash_group_keys))
        .first()
    )
    if not group_hashes:
        return None
    boundaries = F.from_json(
        F.lit(boundaries_json), ArrayType(sort_keys_df.schema["place"].dataType)
    )
    return _BlockBoundaries(
        boundaries,
        len(group_hashes),
        F.xxhash64(F.lit(0), *keys).isin(set(group_hashes)),
    )


def _sample_sort_keys(
    sort_keys_df: DataFrame, rows_per_block: int, max_blocks: int
) -> DataFrame:
    """Return one row with a sorted ``sample`` and its ``stride`` (samples per block), in one pass.

    Keys are sampled at a fixed rate, so their count estimates the input size. They are then
    downsampled to one per random bucket, which bounds the sample size for any input.
    """
    fraction = min(1.0, _SAMPLES_PER_BLOCK / rows_per_block)
    num_buckets = _SAMPLES_PER_BLOCK * max_blocks
    num_blocks = F.least(
        F.ceil(F.sum("drawn") / (fraction * rows_per_block)), F.lit(max_blocks)
    )
    stride = F.greatest(F.floor(F.count("*") / num_blocks), F.lit(1)).cast("int")
    return (
        sort_keys_df.sample(fraction, seed=0)
        .withColumn("lot", F.rand(seed=1) * num_buckets)
        .groupBy(F.floor("lot"))
        .agg(F.min_by("place", "lot").alias("place"), F.count("*").alias("drawn"))
        .agg(
            F.sort_array(F.collect_list("place")).alias("sample"),
            stride.alias("stride"),
        )
    )
