"""A read-only n-gram trie whose levels are Elias-Fano sequences in a memory-mapped file.

See Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017). Each level
stores ascending ``pointers`` to the children of each context, and the children's word ids as
``labels``. Each id is offset by the last label before its context's range, so the labels are also
ascending and a child lookup takes one successor search. Values are quantised to one-byte codes.

Each n-gram is packed into one sortable key, with the first level's word id most significant. The
key is an integer with ``WORD_BITS`` bits per word or, for larger vocabularies, a byte string with
eight bytes per word.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from lastro.llm import arrays
from lastro.llm.elias_fano import EliasFanoReader, pack_sorted
from lastro.sources.files import arrow_file_system

LEVELS = 3
WORD_BITS = 21
WORD_MASK = (1 << WORD_BITS) - 1
NOT_FOUND = -1
NARROW = np.dtype(np.int64)
WIDE = np.dtype(f"S{8 * LEVELS}")


def pack_ids(
    first: np.ndarray,
    second: np.ndarray,
    third: np.ndarray,
    key_type: np.dtype = NARROW,
) -> np.ndarray:
    if key_type == WIDE:
        return np.stack([first, second, third], axis=1).astype(">i8").view(WIDE).ravel()
    return (first.astype(np.int64) << WORD_BITS | second) << WORD_BITS | third


def unpack_ids(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if ngrams.dtype == WIDE:
        return tuple(
            ngrams.view(">i8").reshape(-1, LEVELS).T.astype(np.int64, order="C")
        )
    return ngrams >> 2 * WORD_BITS, ngrams >> WORD_BITS & WORD_MASK, ngrams & WORD_MASK


def prefix_run_offsets(ids: Sequence[np.ndarray], prefix_length: int) -> np.ndarray:
    """Return the offsets of runs of n-grams that share their first ``prefix_length`` word ids."""
    is_boundary = np.zeros(len(ids[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in ids[:prefix_length]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def write_trie(
    location: str, ngrams: np.ndarray, values: Mapping[str, np.ndarray]
) -> None:
    """Write sorted, distinct n-grams and named value arrays, each covering all nodes of one level.

    The write is atomic, so task retries are safe.
    """
    sections, columns = {}, unpack_ids(ngrams)
    for level in reversed(range(LEVELS)):
        pointers, ids = prefix_run_offsets(columns, level), columns[level] + 1
        bases = np.repeat(
            arrays.lengths_to_offsets(ids[pointers[1:] - 1])[:-1], np.diff(pointers)
        )
        sections[f"pointers{level}"] = pack_sorted(np.append(pointers, len(ids)))
        sections[f"labels{level}"] = pack_sorted(np.append(0, bases + ids))
        columns = [column[pointers[:-1]] for column in columns[:level]]
    for name, node_values in values.items():
        sections[name], sections[f"{name}_book"] = _quantise(node_values)

    batch = pa.record_batch({name: [data.tobytes()] for name, data in sections.items()})
    filesystem, path = arrow_file_system(location)
    temp_path = f"{path}.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


class Trie:
    """A stored trie, memory-mapped on a local file system and otherwise read into memory."""

    def __init__(self, location: str):
        filesystem, path = arrow_file_system(location)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        self._sections = {
            name: arrays.from_binary_array(batch[name])[0]
            for name in batch.schema.names
        }
        self._levels = [
            [
                EliasFanoReader(self._sections[f"{part}{level}"])
                for part in ("pointers", "labels")
            ]
            for level in range(LEVELS)
        ]

    def nodes(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return each n-gram's node at every level, or ``NOT_FOUND``. The input must be sorted."""
        path = []
        parents = np.zeros(len(ngrams), np.int64)
        columns = unpack_ids(ngrams)
        for level in range(LEVELS):
            runs = prefix_run_offsets(columns, level + 1)
            children = self._children(
                level, parents[runs[:-1]], columns[level][runs[:-1]]
            )
            parents = np.repeat(children, np.diff(runs))
            path.append(parents)
        return path

    def values(self, name: str, nodes: np.ndarray, default) -> np.ndarray:
        """Return the stored value of each node, falling back to ``default`` for missing nodes."""
        result = np.full(len(nodes), default, np.float64)
        is_found = nodes != NOT_FOUND
        codebook = self._sections[f"{name}_book"].view(np.float64)
        result[is_found] = codebook[self._sections[name][nodes[is_found]]]
        return result

    def _children(self, level: int, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        pointers, labels = self._levels[level]
        query_indices = np.flatnonzero(parents != NOT_FOUND)
        runs = arrays.run_offsets(parents[query_indices])
        contexts = parents[query_indices[runs[:-1]]]
        query_counts = np.diff(runs)
        bases = np.repeat(labels[pointers[contexts]], query_counts)
        positions, is_match = labels.successor(bases + ids[query_indices] + 1)
        in_context = is_match & (
            positions <= np.repeat(pointers[contexts + 1], query_counts)
        )
        children = np.full(len(ids), NOT_FOUND)
        children[query_indices[in_context]] = positions[in_context] - 1
        return children


def _quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantise values into 256 equal-width bins. Return the codes and a codebook of bin means."""
    min_value, max_value = (values.min(), values.max()) if len(values) else (0, 0)
    codes = np.rint((values - min_value) * (255 / (max_value - min_value or 1))).astype(
        np.uint8
    )
    return codes, np.bincount(codes, values, 256) / np.maximum(
        np.bincount(codes, None, 256), 1
    )
