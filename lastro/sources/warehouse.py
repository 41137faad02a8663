"""The warehouse: plain partitioned Parquet tables updated through staged transactions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lastro.operators.partitioning import repartition_by_day
from lastro.runtime import create_small_dataframe
from lastro.schema import MONTH, Table
from lastro.sources.lease import writer_lease
from lastro.sources.staging import (
    StagingArea,
    finish_publishing,
    list_pending_manifests,
    staged,
)
from lastro.sources.tables import Tables

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Warehouse(Tables):
    """A writable folder of tables. Reading a missing table returns an empty DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._turn, self._has_lease = RLock(), False
        if list_pending_manifests(self.folder):
            with self.writing():
                finish_publishing(self.folder)

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Block other writers, so data read inside the context cannot become stale."""
        with self._turn, ExitStack() as stack:
            if not self._has_lease:
                stack.enter_context(writer_lease(self.spark, self.folder.root))
                stack.callback(setattr, self, "_has_lease", False)
                self._has_lease = True
            yield

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success. Until then, reads return the old data."""
        with self.writing(), staged(self.spark, self.folder.root) as stage:
            yield Transaction(self, stage)

    def is_laid_out(self, table: Table) -> bool:
        """Return whether a table exists in a layout that supports adding partitions or files."""
        if not self.has(table) or self.folder.is_file(table.folder):
            return False
        if not table.partitioned_by:
            return True
        is_partition = [
            name.startswith(f"{table.partitioned_by}=")
            for name in self.folder.names(table.folder)
        ]
        if any(is_partition) and not all(is_partition):
            raise ValueError(
                f"{table.name} has files beside its partitions, which Spark ignores"
            )
        return all(is_partition)

    def _open(self, table: Table) -> DataFrame:
        if self.has(table):
            return super()._open(table)
        return create_small_dataframe(self.spark, [], table.columns)


class Transaction:
    """A set of warehouse writes that are committed together or not at all."""

    def __init__(self, warehouse: Warehouse, stage: StagingArea):
        self.warehouse = warehouse
        self.stage = stage

    def fill(self, table: Table, df: DataFrame) -> None:
        """Overwrite a table with unsorted data, repartitioning dated tables to balance files."""
        self.overwrite(
            table,
            repartition_by_day(df, table.dated_by, "id") if table.dated_by else df,
        )

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        temp_path = self._write(table, df)
        if table.partitioned_by and not self.stage.folder.names(temp_path):
            self._write_empty_partition(
                table, f"{temp_path}/{_partition_folder(table, None)}"
            )
        self._place({temp_path: table.folder})

    def replace_partitions(
        self, table: Table, df: DataFrame, partition_values: Iterable
    ) -> None:
        """Overwrite the given partitions with ``df``, emptying any that receive no rows."""
        self._require_layout(table)
        temp_path = self._write(table, df)
        expected = {_partition_folder(table, value) for value in partition_values}
        written = set(self.stage.folder.names(temp_path))
        if unexpected := written - expected:
            raise ValueError(
                f"Rows for {table.name} lie in other partitions: {sorted(unexpected)}"
            )
        for name in expected - written:
            self._write_empty_partition(table, f"{temp_path}/{name}")
        self._place(
            {
                f"{temp_path}/{name}": f"{table.folder}/{name}"
                for name in sorted(expected)
            }
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table, creating the table if it does not exist."""
        if not self.warehouse.has(table):
            self.overwrite(table, df)
            return
        self._require_layout(table)
        temp_path = self._write(table, df)
        new_paths = []
        for name in self.stage.folder.names(temp_path):
            if table.partitioned_by and self.warehouse.folder.exists(
                f"{table.folder}/{name}"
            ):
                new_paths += (
                    f"{name}/{f}"
                    for f in self.stage.folder.names(f"{temp_path}/{name}")
                )
            else:
                new_paths.append(name)
        self._place(
            {f"{temp_path}/{name}": f"{table.folder}/{name}" for name in new_paths}
        )

    def withdraw(self, *tables: Table) -> None:
        """Exclude these tables from the commit, discarding any writes staged for them."""
        for table in tables:
            self.stage.withdraw(table.folder)

    def written(self, table: Table) -> DataFrame:
        """Read the rows that this transaction has staged for a table so far."""
        return Warehouse(self.warehouse.spark, self.stage.folder.root).read(table)

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for this transaction only, so streams do not leak scratch files."""
        path = self.stage.folder.path(f"held-{uuid4().hex}")
        df.write.parquet(path)
        return self.warehouse.spark.read.schema(df.schema).parquet(path)

    def _require_layout(self, table: Table) -> None:
        # Adding a partition to an unpartitioned table would make Spark ignore its existing files.
        if self.warehouse.has(table) and not self.warehouse.is_laid_out(table):
            layout = (
                f"by {table.partitioned_by}" if table.partitioned_by else "as a folder"
            )
            raise ValueError(
                f"{table.name} cannot be changed in part: it is not stored {layout}"
            )

    def _write(self, table: Table, df: DataFrame) -> str:
        rel_path = f"write-{uuid4().hex}"
        partition_columns = [table.partitioned_by] if table.partitioned_by else []
        df = _enforce_schema(df, table)
        if table.sorted_by:
            df = df.sortWithinPartitions(*partition_columns, *table.sorted_by)
        df.write.partitionBy(partition_columns).parquet(
            self.stage.folder.path(rel_path)
        )
        return rel_path

    def _write_empty_partition(self, table: Table, rel_path: str) -> None:
        """Write an empty Parquet file so readers can still infer the table's schema."""
        empty_df = create_small_dataframe(self.warehouse.spark, [], table.columns).drop(
            table.partitioned_by
        )
        empty_df.write.parquet(self.stage.folder.path(rel_path))

    def _place(self, destinations: dict[str, str]) -> None:
        for source, destination in destinations.items():
            self.stage.folder.move(source, destination)
        self.stage.publish(*destinations.values())


def _partition_folder(table: Table, value: object) -> str:
    return f"{table.partitioned_by}={_NULL_PARTITION if value is None else value}"


def _enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the declared columns. A null in a required column fails the write."""
    select_exprs = []
    for name, sql_type in table.columns.items():
        expr = f"CAST(`{name}` AS {sql_type})"
        if name in table.required:
            expr = (
                f"coalesce({expr}, raise_error('{table.name}.{name} must not be null'))"
            )
        select_exprs.append(f"{expr} AS `{name}`")
    if table.dated_by:
        select_exprs.append(f"trunc({table.dated_by}, 'month') AS {MONTH}")
    return df.selectExpr(*select_exprs)
