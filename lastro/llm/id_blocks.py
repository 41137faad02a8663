"""Encode texts as compressed word ids, with one row per block of consecutive texts.

Texts are tokenized once, and all downstream steps read the blocks. A block stores the ids of
frequent words and a ``RARE`` placeholder for each infrequent word. Infrequent words are resolved by
a lookup join. The results are joined to the block's extract rather than to the whole block. An
extract contains only the infrequent words and the ids that share a trigram with one.

Each text has a unique surrogate key, independent of ``doc_id``: its block id plus its position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm import arrays, frames, smoothing
from lastro.llm.parcels import compress_byte_planes, unpack
from lastro.llm.smoothing import RARE, Vocabulary

# Input columns for ``decode_block``.
ID_COLUMNS = "block", "lengths", "ids"
# Slice size that yields one block at a time, since compressed size does not predict decoded size.
SINGLY = 1

_BLOCKS_SCHEMA = """block bigint, doc_ids array<bigint>, lengths binary, ids binary,
    extract_lengths binary, extract_ids binary, infrequent array<bigint>"""


def build_blocks(texts: DataFrame, broadcast_vocab: Broadcast[Vocabulary]) -> DataFrame:
    """Encode ``doc_id`` and ``text`` as blocks. Materialize the result: keys are nondeterministic."""

    def encode(keys: pa.Array, doc_ids: pa.Array, batch: pa.Array):
        hashes, offsets = smoothing.hash_words(batch)
        ids = broadcast_vocab.value.ids[hashes]
        in_extract = is_infrequent = ids == RARE
        if broadcast_vocab.value.joined_words:
            padded = np.pad(is_infrequent, 2)
            in_extract = np.any(
                [padded[shift : shift + len(ids)] for shift in range(5)], axis=0
            )
        return (
            keys[:1],
            _to_single_list_array(doc_ids),
            [compress_byte_planes(np.diff(offsets))],
            [compress_byte_planes(ids)],
            [compress_byte_planes(arrays.segment_sums(in_extract, offsets))],
            [compress_byte_planes(ids[in_extract])],
            _to_single_list_array(hashes[is_infrequent].view(np.int64)),
        )

    keyed_texts = texts.select(
        F.monotonically_increasing_id().alias("key"), "doc_id", "text"
    )
    return frames.map_slices(keyed_texts, encode, _BLOCKS_SCHEMA)


def build_extracts(blocks: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each block's extract, with the ``code`` of every infrequent ``word`` that has one."""
    word_lists = blocks.select(
        "block", F.size("infrequent").alias("size"), "infrequent"
    )
    words = word_lists.select(
        "block", "size", F.posexplode("infrequent").alias("nth", "word")
    )
    # Force a sort-merge join: Spark estimates a block as one small row and may broadcast all words.
    word_codes = words.select("block", "size", "word", "nth").join(
        codes.hint("merge"), "word"
    )
    # A single packed integer takes a third of the space of a two-field struct.
    code_and_position = F.col("code") * F.col("size") + F.col("nth")
    codes_by_block = word_codes.groupBy("block").agg(
        F.collect_list(code_and_position).alias("found")
    )
    extracts = blocks.select("block", "extract_lengths", "extract_ids")
    return extracts.join(codes_by_block.hint("merge"), "block", "left")


def decode_block(
    block: pa.Array, lengths: pa.Array, ids: pa.Array
) -> tuple[np.ndarray, ...]:
    """Decode one block into text keys, word ids and per-text offsets into those ids."""
    offsets = arrays.lengths_to_offsets(unpack(lengths[0].as_py()))
    return (
        block[0].as_py() + np.arange(len(offsets) - 1),
        unpack(ids[0].as_py(), np.int32),
        offsets,
    )


def decode_extract(*columns: pa.Array) -> tuple[np.ndarray, ...]:
    """Decode a ``build_extracts`` row like ``decode_block``, adding a code (or 0) per ``RARE``."""
    keys, ids, offsets = decode_block(*columns[:-1])
    codes = np.zeros(np.count_nonzero(ids == RARE), np.int64)
    matched_codes, positions = np.divmod(
        arrays.from_list_array(columns[-1])[0], len(codes)
    )
    codes[positions] = matched_codes
    return keys, ids, offsets, codes


def _to_single_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return arrays.to_list_array(values, np.array([0, len(values)]))
