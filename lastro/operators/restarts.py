"""Running sums that reset to zero each time they reach a threshold.

Each reset depends on the previous one, so a naive implementation scans each group sequentially
in a single task. Three properties allow a distributed computation:

* A value that reaches the threshold on its own (a spike) always ends a run. Spikes therefore
  split a group into independent segments.
* Within a segment, a run ends at the first row where the cumulative sum has grown by at least the
  threshold since the previous reset. Only rows where that sum is at its running maximum are reset
  candidates, and each candidate can be linked to the one that would end the next run.
* The actual resets form the chain of links from the start of the segment. Pointer doubling
  traverses a chain of n runs in log n passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.operators.ordered import (
    BlockedWindow,
    running_count,
    running_max,
    running_sum,
)
from lastro.operators.relational import join_null_safe, union_all
from lastro.runtime import materialize, release


def running_sums_with_reset(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, threshold: int
) -> DataFrame:
    """Return the row that ends each run, with its ``run`` number, ``run_sum`` and ``run_rows``.

    A run ends when a row's value, or the sum since the last reset, reaches ``threshold``, which
    must be positive. Any excess is discarded. ``order_by`` must have no ties.
    """
    if threshold <= 0:
        raise ValueError("The threshold must be positive")
    candidates_df = materialize(
        _find_reset_candidates(
            df.select(key, *order_by, value_col), key, order_by, value_col, threshold
        )
    )
    links_df = materialize(_links(candidates_df, key, order_by, value_col, threshold))
    runs_df = _traverse_reset_links(links_df, key).select(
        key,
        *(F.col("end")[column].alias(column) for column in order_by),
        (F.col("end.level") - F.col("level")).alias("run_sum"),
        (F.col("end.nth") - F.col("nth")).alias("run_rows"),
    )
    numbered_df = (
        BlockedWindow.by(runs_df, [key], order_by)
        .with_running(run=running_count())
        .rows
    )
    return numbered_df.select(key, *order_by, "run", "run_sum", "run_rows")


def _find_reset_candidates(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, threshold: int
) -> DataFrame:
    """Return possible run ends with ``segment``, row number ``nth`` and cumulative sum ``level``."""
    is_spike = F.col(value_col) >= threshold
    spike_flag = is_spike.cast("int")
    group_window = BlockedWindow.by(df, [key], order_by).with_running(
        spikes=running_sum(spike_flag)
    )
    segment_window = group_window.within(segment=F.col("spikes") - spike_flag)
    cumulative_window = segment_window.with_running(
        level=running_sum(value_col), nth=running_count()
    )
    is_eligible_max = (F.col("level") == F.col("highest")) & (
        F.col("level") >= threshold
    )
    candidates_df = cumulative_window.with_running(
        highest=running_max("level")
    ).rows.filter(is_spike | is_eligible_max)
    return candidates_df.select(key, "segment", "nth", "level", value_col, *order_by)


def _links(
    candidates_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    threshold: int,
) -> DataFrame:
    """Link each segment start and reset candidate to the ``end`` of the run that would follow it."""
    is_spike = F.col(value_col) >= threshold
    segment_starts_df = candidates_df.select(key, "segment").distinct()
    segment_starts_df = segment_starts_df.withColumns(
        {"nth": F.lit(0), "level": F.lit(0)}
    )
    run_starts_df = union_all(
        [
            segment_starts_df,
            candidates_df.filter(~is_spike).select(*segment_starts_df.columns),
        ]
    )
    # Sort by descending cumulative sum, with the spike first. Each run then ends at the candidate
    # with the lowest row number among those sorted before its target sum.
    run_ends_df = candidates_df.select(
        key,
        "segment",
        F.when(~is_spike, -F.col("level")).alias("depth"),
        F.struct((-F.col("nth")).alias("earliness"), "nth", "level", *order_by).alias(
            "candidate"
        ),
    )
    targets_df = run_starts_df.withColumn("depth", -F.col("level") - threshold)
    search_window = BlockedWindow.by(
        union_all([run_ends_df, targets_df]), [key, "segment"], ["depth", "nth"]
    )
    matched_df = search_window.with_running(end=running_max("candidate")).rows
    return matched_df.dropna(subset=["nth", "end"]).select(
        key, "segment", "nth", "level", "end"
    )


def _traverse_reset_links(links_df: DataFrame, key: str) -> DataFrame:
    """Return the links reachable from each segment's start, using pointer doubling."""
    node_keys = [key, "segment", "nth"]
    visited_df = links_df.filter(F.col("nth") == 0).select(*node_keys)
    pointers_df = links_df.select(*node_keys, F.col("end.nth").alias("target"))
    while True:
        frontier_df = (
            pointers_df.join(visited_df, node_keys, "semi")
            .drop("nth")
            .withColumnRenamed("target", "nth")
        )
        frontier_df = materialize(frontier_df)
        if frontier_df.isEmpty():
            return materialize(links_df.join(visited_df, node_keys, "semi"))
        visited_df = visited_df.unionByName(frontier_df)
        next_hop_df = pointers_df.toDF(key, "segment", "target", "further")
        doubled_df = join_null_safe(
            pointers_df, next_hop_df, [key, "segment", "target"], "inner"
        )
        doubled_df = doubled_df.select(*node_keys, F.col("further").alias("target"))
        previous_pointers_df = pointers_df
        pointers_df = materialize(doubled_df)
        release(previous_pointers_df)
