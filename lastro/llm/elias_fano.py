"""Elias-Fano encoding of sorted integers, using about 2 + log2(max / count) bits per value.

The low bits of each value are packed contiguously. The high bits are unary-coded: value ``i``
sets bit ``high + i`` of a bit vector. Lookups read the packed bytes without decompressing them.
"""

from __future__ import annotations

import numpy as np

from lastro.llm import arrays

_HEADER_BYTES = 16
# Lookup table of set-bit positions for each byte value.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
)


def pack_sorted(values: np.ndarray) -> np.ndarray:
    """Encode a non-empty, ascending array of integers in [0, 2**56) as bytes."""
    values = np.ascontiguousarray(values, "<i8")
    count = len(values)
    width = max(0, (int(values[-1]) // count).bit_length() - 1)
    low = np.unpackbits(
        values.view(np.uint8).reshape(count, 8), 1, width, bitorder="little"
    )
    high = np.zeros(count + (values[-1] >> width) + 64, bool)
    high[(values >> width) + np.arange(count)] = True
    header = np.array([count, width], "<i8").view(np.uint8)
    return np.concatenate(
        [header, *(np.packbits(bits, bitorder="little") for bits in (low, high))]
    )


class EliasFanoReader:
    """A vectorized reader for ``pack_sorted`` output. Its methods take and return arrays."""

    def __init__(self, data: np.ndarray):
        self._count, self._width = data[:_HEADER_BYTES].view("<i8").tolist()
        self._low = arrays.unaligned_uint64_view(data[_HEADER_BYTES:])
        self._high = data[_HEADER_BYTES + -(-self._count * self._width // 8) :]
        self._ones = arrays.lengths_to_offsets(np.bitwise_count(self._high))
        self._zeros = 8 * np.arange(len(self._ones)) - self._ones

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._select(indices, ones=True) - indices
        ) << self._width | self._low_bits(indices)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        # Elements are bucketed by high bits. Out-of-range values clamp to the last, empty bucket.
        buckets = np.minimum(values >> self._width, self._zeros[-1] - 1)
        ends = self._select(buckets, ones=False) - buckets
        prev_buckets = np.maximum(buckets - 1, 0)
        starts = np.where(
            buckets > 0, self._select(prev_buckets, ones=False) - prev_buckets, 0
        )

        target_low_bits = values & ((1 << self._width) - 1)
        is_match = np.zeros(len(values), bool)
        active = np.flatnonzero(starts < ends)
        while active.size:
            low, high = starts[active], ends[active]
            middle = (low + high) >> 1
            diff = self._low_bits(middle) - target_low_bits[active]
            is_match[active[diff == 0]] = True
            starts[active] = low = np.where(diff < 0, middle + 1, low)
            ends[active] = high = np.where(diff < 0, high, middle)
            active = active[low < high]
        return starts, is_match

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._low[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the bit position for each rank: select1 if ``ones``, otherwise select0."""
        prefix_counts = self._ones if ones else self._zeros
        byte_pos = np.searchsorted(prefix_counts, ranks, "right") - 1
        return (
            8 * byte_pos
            + _SET_BITS[
                self._high[byte_pos] if ones else ~self._high[byte_pos],
                ranks - prefix_counts[byte_pos],
            ]
        )
