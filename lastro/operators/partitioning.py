"""Repartitioning helpers for work whose cost Spark cannot infer from the input size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.runtime import create_small_dataframe

NULL_DATE_KEY = 2**31 - 1


def estimate_partition_count(df: DataFrame) -> int:
    """Return the input partition count, capped at the shuffle setting but at least one per core."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        min(df.rdd.getNumPartitions(), shuffle_partitions),
    )


def count_rows_by_day(df: DataFrame, date_col: str) -> dict[int, int]:
    """Return row counts keyed by days since the Unix epoch, or ``NULL_DATE_KEY`` for null dates."""
    return dict(df.groupBy(_day(date_col)).count().collect())


def repartition_by_day(
    df: DataFrame,
    date_col: str,
    unique_col: str,
    day_counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Repartition into evenly sized partitions that each cover as few days as possible.

    Days map to consecutive ranges of row offsets, which are split evenly, so small days share a
    partition and a large day spans many. A write partitioned by day or month then produces few,
    evenly sized files. Null dates count as one extra day. Only the result of ``count_rows_by_day``
    is collected to the driver, and passing ``day_counts`` skips that step.
    """
    day_key = _day(date_col)
    day_ranges = []
    total_rows = 0
    for day, row_count in sorted(
        (count_rows_by_day(df, date_col) if day_counts is None else day_counts).items()
    ):
        day_ranges.append((day, total_rows, row_count))
        total_rows += row_count
    if not day_ranges:
        return df
    range_schema = {"_day": "int", "_start": "bigint", "_size": "bigint"}
    day_ranges_df = F.broadcast(
        create_small_dataframe(df.sparkSession, day_ranges, range_schema)
    )

    num_partitions = estimate_partition_count(df)
    row_offset = F.col("_start") + F.pmod(F.xxhash64(unique_col), F.col("_size"))
    return (
        df.join(day_ranges_df, day_key == F.col("_day"), "left")
        .repartitionById(
            num_partitions, (row_offset * (num_partitions / total_rows)).cast("int")
        )
        .drop(*range_schema)
    )


def _day(date_col: str) -> Column:
    return F.coalesce(F.unix_date(F.to_date(date_col)), F.lit(NULL_DATE_KEY))
