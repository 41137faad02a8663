"""NumPy utilities for ragged arrays, stored as flat ``values`` plus ``offsets``.

Segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in an Arrow list array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split ``values`` into runs of consecutive equal elements."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def unaligned_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of ``data`` in which element ``i`` is the uint64 starting at byte ``i``."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element holding each segment's bytes."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(array: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary array, which must not contain nulls."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


class HashTable:
    """A linear-probing hash table from unique uint64 keys to numbers, with vectorized lookups."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: int):
        self._bits = (2 * len(keys) + 1).bit_length()
        # Empty slots hold -1, which indexes the sentinel key and default value appended here.
        self._keys = np.append(keys, np.uint64(0))
        self._values = np.append(values, values.dtype.type(default))
        self._slots = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while pending.size:
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = self._next(slots[collided])

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        indices = self._slots[slots]
        pending = np.flatnonzero((indices >= 0) & (self._keys[indices] != keys))
        while pending.size:
            slots[pending] = self._next(slots[pending])
            indices[pending] = entries = self._slots[slots[pending]]
            pending = pending[(entries >= 0) & (self._keys[entries] != keys[pending])]
        return self._values[indices]

    def as_dict(self) -> dict[int, int]:
        return dict(
            zip(self._keys[:-1].tolist(), self._values[:-1].tolist(), strict=True)
        )

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_GAMMA) >> (64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)
