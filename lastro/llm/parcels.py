"""Batched shuffling of small numeric key-value entries.

With one row per entry, the row overhead would be several times the payload. Each task therefore
packs its entries for a destination into a block: a single row whose columns are compressed arrays.

With too many destinations, each block would hold only one or two entries. The shuffle then runs in
multiple stages, where each intermediate bucket merges the blocks that many tasks produced for a
range of destinations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from lastro.llm import arrays, frames

# Maximum number of destinations or intermediate buckets that one shuffle stage splits entries into.
FAN_OUT = 8192
SLICE_BYTES = 3 << 20

_FOLD_AT = 2_000_000
# Number of entries a task buffers, across slices, before packing them into blocks.
_LOAD = 800_000
# Minimum byte plane length at which a separate entropy coding table saves more than it costs.
_LONG_PLANE_THRESHOLD = 1024

# Parallel arrays of keys and values.
Entries = tuple[np.ndarray, np.ndarray]


def compress_byte_planes(values: np.ndarray) -> bytes:
    """Compress values by byte plane, so that unused high-order bytes take almost no space."""
    planes = np.ascontiguousarray(values).reshape(-1, 1).view(np.uint8).T
    if planes.shape[1] < _LONG_PLANE_THRESHOLD:
        return zstandard.compress(planes.tobytes(), 1)
    compressor = zstandard.ZstdCompressor(1).compressobj(planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    parts = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join([*parts, compressor.flush()])


def unpack(compressed: bytes, dtype=np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    itemsize = np.dtype(dtype).itemsize
    return planes.reshape(itemsize, len(planes) // itemsize).T.ravel().view(dtype)


@dataclass(frozen=True)
class ShuffleRoute:
    """Defines how one type of entry is partitioned, serialized and merged during a shuffle.

    ``address`` maps each key to an index below ``destinations``. ``wrap`` serializes entries into
    the binary ``columns`` of a block, ``unwrap`` deserializes them, and ``merge`` combines the
    entries of several blocks.
    """

    destinations: int
    address: Callable[[np.ndarray], np.ndarray]
    columns: Sequence[str]
    wrap: Callable[[np.ndarray, np.ndarray], Sequence[bytes]]
    unwrap: Callable[..., Entries]
    merge: Callable[[Iterable[Entries]], Entries]

    def send(
        self, rows: DataFrame, extract_entries: Callable[..., Entries], slice_bytes: int
    ) -> DataFrame:
        """Extract entries from each slice of rows and pack them into blocks by ``destination``."""
        first_span, *remaining_spans = spans(self.destinations)
        blocks = self._hop(rows, extract_entries, first_span, slice_bytes)
        for span in remaining_spans:
            blocks = self._hop(
                repartition_by_destination(blocks).drop("destination"),
                self.open,
                span,
                SLICE_BYTES,
            )
        return blocks

    def open(self, *columns: pa.Array) -> Entries:
        """Deserialize the blocks stored in ``columns`` and merge their entries."""
        return self.merge(map(self.unwrap, *(column.to_pylist() for column in columns)))

    def deliver(
        self, blocks: DataFrame, reducer: Callable[..., Sequence], schema: str
    ) -> DataFrame:
        """Shuffle the blocks and call ``reducer(destination, keys, values)`` once per destination."""
        build_batch = frames.make_batch_builder(schema)

        def reduce_partition(batches):
            for destination, group in groupby(frames.iter_rows(batches), itemgetter(0)):
                entries = self.merge(self.unwrap(*row[1:]) for row in group)
                yield build_batch(reducer(destination, *entries))

        shuffled = blocks.repartition("destination").sortWithinPartitions("destination")
        return shuffled.mapInArrow(reduce_partition, schema)

    def _hop(
        self,
        rows: DataFrame,
        extract_entries: Callable[..., Entries],
        span: int,
        slice_bytes: int,
    ) -> DataFrame:
        schema = ", ".join(
            ["destination bigint", *(f"{name} binary" for name in self.columns)]
        )
        build_batch = frames.make_batch_builder(schema)

        def pack_blocks(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            buckets = self.address(keys) // span
            order = np.argsort(
                buckets.astype(np.min_scalar_type(buckets.max())), kind="stable"
            )
            bucket_indices = (
                order[start:end]
                for start, end in pairwise(arrays.run_offsets(buckets[order]))
            )
            blocks = (
                (int(buckets[idx[0]]), *self.wrap(keys[idx], values[idx]))
                for idx in bucket_indices
            )
            return build_batch(list(zip(*blocks, strict=True)))

        def pack_partition(batches):
            buffer, buffered_count = [], 0
            for batch_slice in frames.slice_batches(batches, slice_bytes):
                buffer.append(extract_entries(*batch_slice.columns))
                buffered_count += len(buffer[-1][0])
                if buffered_count >= _LOAD:
                    yield pack_blocks(*self.merge(buffer))
                    buffer, buffered_count = [], 0
            if buffered_count:
                yield pack_blocks(*self.merge(buffer))

        return rows.mapInArrow(pack_partition, schema)


def spans(num_destinations: int) -> list[int]:
    """Return the destinations per block at each stage, using as few stages as ``FAN_OUT`` allows."""
    num_stages = next(n for n in count(1) if FAN_OUT**n >= num_destinations)
    fan_out = min(math.ceil(num_destinations ** (1 / num_stages)), FAN_OUT)
    return [
        fan_out**remaining_stages for remaining_stages in reversed(range(num_stages))
    ]


def repartition_by_destination(blocks: DataFrame) -> DataFrame:
    """Repartition blocks by destination, allowing skewed destinations to be split across tasks."""
    return blocks.hint("rebalance", "destination").sortWithinPartitions("destination")


def concatenate(parts: Iterable[Entries]) -> Entries:
    keys, values = map(np.concatenate, zip(*parts, strict=True))
    return keys, values


def sum_by_key(parts: Iterable[Entries], key_type=np.int64) -> Entries:
    """Return sorted keys and their sums, aggregating incrementally to limit memory use."""
    buffer = [(np.empty(0, key_type), np.empty(0, np.int64))]
    pending_count = 0
    for part in parts:
        buffer.append(part)
        pending_count += len(part[0])
        if pending_count > _FOLD_AT:
            buffer, pending_count = [_sum_by_key(buffer)], 0
    return _sum_by_key(buffer)


def _sum_by_key(parts: list[Entries]) -> Entries:
    keys, values = concatenate(parts)
    order = np.argsort(keys)
    runs = arrays.run_offsets(keys := keys[order])
    return keys[runs[:-1]], arrays.segment_sums(values[order], runs)
