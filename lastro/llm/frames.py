"""Adapters between DataFrames and array functions, using size-bounded Arrow batch slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from lastro.llm.arrays import lengths_to_offsets, run_offsets

SLICE_BYTES = 1 << 20
BROADCAST_IDS = 2_000_000

_ROW_BYTES = 64


def text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows even when ids are duplicated or null."""
    return F.xxhash64(doc_id(), text()).alias("row_key")


def select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(doc_id(), text())


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of whole rows that exceed ``slice_bytes`` by at most one row."""
    for batch in batches:
        sizes = np.full(batch.num_rows, _ROW_BYTES)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                sizes += 8 * pc.list_value_length(column).fill_null(
                    0
                ).to_numpy().astype(np.int64)
        for start, end in pairwise(
            run_offsets(lengths_to_offsets(sizes)[:-1] // slice_bytes)
        ):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting one slice at a time to bound memory."""
    for chunk in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in chunk.columns), strict=True)


def make_batch_builder(schema: str) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that builds a batch with ``schema`` from one array or list per column."""
    fields = to_arrow_schema(DataType.fromDDL(schema))

    def build_batch(columns: Sequence) -> pa.RecordBatch:
        arrays = [
            _to_arrow_array(c, field.type)
            for c, field in zip(columns, fields, strict=True)
        ]
        return pa.record_batch(arrays, fields)

    return build_batch


def map_slices(
    rows: DataFrame,
    transform: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each slice's columns; it may return columns of any common length."""
    build_batch = make_batch_builder(schema)

    def map_partition(batches):
        return (
            build_batch(transform(*chunk.columns))
            for chunk in slice_batches(batches, slice_bytes)
        )

    return rows.mapInArrow(map_partition, schema)


def map_groups(
    rows: DataFrame, transform: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Apply ``transform`` to batches of complete groups, passing group offsets and non-key columns.

    The first column is the integer grouping key. The caller must ensure group sizes are bounded.
    """
    build_batch = make_batch_builder(schema)
    key = rows.columns[0]

    def transform_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return build_batch(
            transform(run_offsets(batch[key].to_numpy()), *batch.columns[1:])
        )

    def map_partition(batches):
        pending = []
        for chunk in slice_batches(batches):
            batch = pa.concat_batches([*pending, chunk])
            if last_group_start := run_offsets(batch[key].to_numpy())[-2]:
                yield transform_batch(batch.slice(0, last_group_start))
            pending = [batch.slice(last_group_start)]
        yield from map(transform_batch, pending)

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(map_partition, schema)
    )


def make_arrow_udf(
    transform: Callable[[pa.Array], object],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function mapping an array to same-length values or struct fields."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def transform_arrays(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in slice_batches(
            (pa.record_batch([a], ["value"]) for a in arrays), slice_bytes
        ):
            result = transform(chunk.column(0))
            if pa.types.is_struct(arrow_type):
                field_arrays = [
                    _to_arrow_array(c, f.type)
                    for c, f in zip(result, arrow_type, strict=True)
                ]
                result = pa.StructArray.from_arrays(
                    field_arrays, fields=list(arrow_type)
                )
            yield _to_arrow_array(result, arrow_type)

    return F.arrow_udf(transform_arrays, result_type)


def filter_by_ids(
    documents: DataFrame, ids: DataFrame, how: str, key: Column | None = None
) -> DataFrame:
    """Filter by a ``semi`` or ``anti`` join to materialized ids on ``key`` (default ``doc_id``)."""
    ids = broadcast_if_small(ids.toDF("chosen"))
    return documents.join(ids, (doc_id() if key is None else key) == ids["chosen"], how)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast materialized ids if there are at most ``BROADCAST_IDS``, to avoid shuffling text."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
