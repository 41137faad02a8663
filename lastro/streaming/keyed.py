"""Hash-bucketed tables that support streaming appends and upserts by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro import settings
from lastro.operators.relational import get_latest_per_key
from lastro.schema import Table
from lastro.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class KeyedTable:
    """A table bucketed by a hash of its first key column and sorted by key within each bucket.

    A batch reads and rewrites only the buckets containing its keys. The partition column name
    includes the bucket count, so a run with a different count fails instead of misplacing rows.
    """

    table: Table
    keys: Sequence[str]
    order: Sequence[str]

    def read(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(self.table)

    def read_near(self, warehouse: Warehouse, lookup_keys: DataFrame) -> DataFrame:
        """Read the table, pruned to the buckets and first-key range of ``lookup_keys``."""
        bucketed_table = self._stored(warehouse.spark)
        key = self.keys[0]
        aggregations = (
            F.collect_set(bucketed_table.partitioned_by),
            F.min(key),
            F.max(key),
        )
        buckets, min_key, max_key = (
            self._with_bucket(lookup_keys).agg(*aggregations).first()
        )
        df = warehouse.read(bucketed_table).filter(
            F.col(bucketed_table.partitioned_by).isin(buckets)
        )
        return df.filter(F.col(key).between(min_key, max_key)).select(
            *self.table.columns
        )

    def append(self, change: Transaction, df: DataFrame) -> DataFrame:
        """Append rows and return them as written."""
        bucketed_table = self._stored(change.warehouse.spark)
        change.append(
            bucketed_table,
            self._with_bucket(df).hint("rebalance", bucketed_table.partitioned_by),
        )
        return change.written(self.table)

    def upsert(self, change: Transaction, df: DataFrame) -> None:
        """Merge rows into the table, keeping the latest row per key according to ``order``."""
        bucketed_table = self._stored(change.warehouse.spark)
        bucket_col = bucketed_table.partitioned_by
        updates = change.hold(self._latest(df))
        if (
            affected_buckets := self._with_bucket(updates)
            .agg(F.collect_set(bucket_col))
            .first()[0]
        ):
            existing = (
                change.warehouse.read(bucketed_table)
                .filter(F.col(bucket_col).isin(affected_buckets))
                .drop(bucket_col)
            )
            merged = self._with_bucket(self._latest(existing.union(updates)))
            change.replace_partitions(
                bucketed_table, merged.hint("rebalance", bucket_col), affected_buckets
            )

    def _latest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            column for column in self.table.columns if column not in self.keys
        ]
        return get_latest_per_key(df, self.keys, self.order, value_columns).select(
            *self.table.columns
        )

    def _stored(self, spark: SparkSession) -> Table:
        bucket_col = _bucket_column(spark)
        keys = tuple(self.keys)
        columns = {**self.table.columns, bucket_col: "int"}
        return replace(
            self.table, columns=columns, partitioned_by=bucket_col, sorted_by=keys
        )

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        bucket_id = F.pmod(
            F.xxhash64(self.keys[0]),
            F.lit(settings.get_stream_bucket_count(df.sparkSession)),
        )
        return df.withColumn(_bucket_column(df.sparkSession), bucket_id)


def _bucket_column(spark: SparkSession) -> str:
    return f"bucket_of_{settings.get_stream_bucket_count(spark)}"
