"""Spark session utilities: scratch storage, lineage truncation and concurrent actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from datetime import datetime, timezone
from typing import TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lastro.sources.files import Folder

T = TypeVar("T")
R = TypeVar("R")

_scratch_tables: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_working_tables: ContextVar[list[DataFrame]] = ContextVar("working_tables")


def start_session(
    app_name: str, settings: Iterable[tuple[str, str]] = ()
) -> SparkSession:
    """Get or create a session tuned for many small actions. Jobs also run on any other session."""
    options = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        **dict(settings),
    }
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder under ``spark.checkpoint.dir`` that is deleted on application exit."""
    return _shared_folder(spark).make_temporary(f"lastro-{label}-{uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table that survives executor loss, and read it back.

    This also gives Spark accurate size statistics, so joins broadcast it only if it is small.
    """
    scratch_root = _shared_folder(df.sparkSession)
    path = f"{scratch_root.make_temporary(f'lastro-step-{uuid4().hex}')}/rows"
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _scratch_tables[materialized_df] = scratch_root
    _working_tables.get([]).append(materialized_df)
    return materialized_df


def materialize_and_clean_up(job: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize a job's result and delete its intermediate scratch tables."""
    intermediate_dfs: list[DataFrame] = []
    token = _working_tables.set(intermediate_dfs)
    try:
        df = job(*args)
    finally:
        _working_tables.reset(token)
    result = materialize(df)
    for intermediate_df in intermediate_dfs:
        release(intermediate_df)
    return result


def release(df: DataFrame) -> None:
    """Delete a ``materialize`` result that will not be read again. No-op for other DataFrames."""
    if df in _scratch_tables:
        _scratch_tables.pop(df).remove_temporary()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so Spark can delete the shuffle files of finished jobs.

    Spark only detects unreferenced shuffles after a collection, which is rare on an idle driver.
    """
    spark._jvm.System.gc()


def _shared_folder(spark: SparkSession) -> Folder:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.gettempdir()
    return Folder(spark, root)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate the optimizer uses to plan broadcasts, without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few control rows without starting Python workers."""
    schema = StructType.fromDDL(
        ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
    )
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run one Spark action per item concurrently, so small jobs can use idle executors."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the given actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the ledger and load log."""
    return datetime.now(timezone.utc).replace(tzinfo=None)
