"""Batch and streaming readers for a folder of Parquet tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.feeds import BALANCES, POSITIONS, RF_ORDERS, RV_ORDERS
from lastro.schema import MONTH, Table
from lastro.sources.files import Folder
from lastro.sources.staging import is_live_warehouse, list_pending_manifests

FILES_PER_BATCH = 10_000


def stream_options(files_per_batch: int) -> dict[str, object]:
    """Return file stream options that cap the batch size and prevent skipping old files."""
    return {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}


class Tables:
    """Reads tables stored as ``<name>.parquet`` in an export folder or a live warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    def names(self) -> list[str]:
        """List the names of the existing tables."""
        name_parts = (name.rpartition(".") for name in self.folder.names())
        return [stem for stem, _, suffix in name_parts if suffix == "parquet"]

    def has(self, table: Table) -> bool:
        return self.folder.exists(table.folder)

    @property
    def is_live(self) -> bool:
        """Whether the folder is a warehouse that jobs write to, rather than an export."""
        return is_live_warehouse(self.folder)

    def read(self, table: Table) -> DataFrame:
        """Read a table's declared columns, plus the month column if ``dated_by`` is set."""
        df = self._open(table)
        return df.selectExpr(*_build_select_expressions(table, df))

    def stream(self, table: Table, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read an append-only table as a stream, with the same columns as ``read``."""
        if table.dated_by and self.is_live:
            raise ValueError(
                f"{table.name} in {self.folder.root} cannot be streamed: loads replace its months, "
                "whose rows would count twice. Stream from a folder that only gains files."
            )
        # File streams require a folder or a glob; braces turn a single file name into a glob.
        source = (
            f"{{{table.folder}}}" if self.folder.is_file(table.folder) else table.folder
        )
        reader = self.spark.readStream.schema(table.ddl).options(
            **stream_options(files_per_batch)
        )
        stream_df = reader.parquet(self.folder.path(source))
        return stream_df.selectExpr(*_build_select_expressions(table, stream_df))

    def select_statement(self, table: Table) -> str:
        """Return the SQL equivalent of ``read``. It queries by path, so it sees current files."""
        location = self.folder.path(table.folder).replace("`", "``")
        columns = ", ".join(_build_select_expressions(table, self._open(table)))
        return f"SELECT {columns} FROM parquet.`{location}`"

    def max_id(self, table: Table) -> int:
        """Return the maximum id in a table, or 0 if it is empty.

        For tables partitioned by month, the latest partition is queried first. Using its maximum
        as a lower bound lets Parquet statistics skip nearly all of the remaining data.
        """

        def get_max_id(df: DataFrame) -> int | None:
            # Taking the top row runs one Spark job, whereas an aggregate would run two.
            top_row = df.select("id").orderBy(F.desc("id")).first()
            return top_row and top_row.id

        df = self.read(table)
        months = re.findall(
            rf"{MONTH}=([-\d]+)", " ".join(self.folder.names(table.folder))
        )
        if months and (
            lower_bound := get_max_id(df.filter(F.col(MONTH) == max(months)))
        ):
            df = df.filter(F.col("id") >= lower_bound)
        return get_max_id(df) or 0

    @property
    def positions(self) -> DataFrame:
        return self.read(POSITIONS.table)

    @property
    def rf_orders(self) -> DataFrame:
        return self.read(RF_ORDERS.table)

    @property
    def rv_orders(self) -> DataFrame:
        return self.read(RV_ORDERS.table)

    @property
    def balances(self) -> DataFrame:
        return self.read(BALANCES.table)

    @property
    def facts(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """The fact tables: positions, fixed-income orders, variable-income orders and balances."""
        return self.positions, self.rf_orders, self.rv_orders, self.balances

    def _open(self, table: Table) -> DataFrame:
        if list_pending_manifests(self.folder):
            raise RuntimeError(
                f"A change to {self.folder.root} is only half published. If its job has stopped, "
                "any job that writes to the warehouse, such as init, will finish it."
            )
        return self.spark.read.schema(table.ddl).parquet(self.folder.path(table.folder))


def _build_select_expressions(table: Table, df: DataFrame) -> list[str]:
    select_exprs = [f"`{name}`" for name in table.columns]
    if table.dated_by:
        # Use the month partition column when present, so filters on it can prune partitions.
        is_partitioned = MONTH in df.columns
        month_expr = (
            f"CAST({MONTH} AS date)"
            if is_partitioned
            else f"trunc({table.dated_by}, 'month')"
        )
        select_exprs.append(f"{month_expr} AS {MONTH}")
    return select_exprs
