"""Byte-level byte-pair encoding (BPE) and decoding using merge ranks from a ``.tiktoken`` file.

Each task pre-tokenizes its texts into pieces, deduplicates them and buckets them by length into
padded matrices. Each iteration merges the leftmost lowest-rank pair in every row, compacts the row,
looks up the two new adjacent pairs in a hash table and removes finished rows from the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm import arrays, frames

# Pre-tokenization pattern for the GPT-2 vocabulary (50,256 ranks).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pN\pP\pS\pM\pZ\pC]"
_BUCKET_WIDTHS = (4, 8, 12, 16, 32, 64, 128, 256, 512, 1024)
# Sentinel for padding in token arrays and for unmergeable pairs in rank arrays.
_NO_RANK = np.iinfo(np.int32).max


def read_ranks(path: str | Path) -> dict[bytes, int]:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class BytePairCodec:
    """A BPE tokenizer that uses ranks as token ids. The vocabulary must include all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._pattern = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)], pa.large_binary()
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        keys = np.fromiter(pair_ranks, np.uint64)
        merged_ids = np.fromiter(pair_ranks.values(), np.int32)
        self._pairs = arrays.HashTable(keys, merged_ids, _NO_RANK)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces, piece_offsets = [], [0]
        unassigned_mask = pc.match_substring_regex(
            texts, _UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        for text, has_unassigned in zip(
            texts.to_pylist(), unassigned_mask, strict=True
        ):
            if has_unassigned:
                pieces += self._split_novel(text)
            else:
                pieces += self._pattern.findall(text, concurrent=False)
            piece_offsets.append(len(pieces))
        encoded = (
            pa.array(pieces, pa.large_string())
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        ids, starts, counts = self._encode_pieces(encoded.dictionary)
        indices = encoded.indices.to_numpy()
        offsets = arrays.lengths_to_offsets(counts[indices])[piece_offsets]
        return arrays.to_list_array(
            ids[arrays.concat_ranges(starts[indices], counts[indices])], offsets
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or null if it contains a null or unknown id."""
        ids, offsets = arrays.from_list_array(id_lists)
        in_range = (ids >= 0) & (ids < len(self._tokens))
        tokens = self._tokens.take(
            pa.array(np.where(in_range, ids, 0).astype(np.int64), mask=~in_range)
        )
        data, token_offsets = arrays.from_binary_array(tokens.fill_null(b""))
        null_counts = arrays.segment_sums(
            tokens.is_null().to_numpy(zero_copy_only=False), offsets
        )
        return pc.if_else(
            null_counts == 0, arrays.to_binary_array(data, token_offsets[offsets]), None
        )

    def _split_novel(self, text: str) -> list[str]:
        """Split text, treating Unicode alphanumerics too new for tiktoken and Arrow as symbols."""
        chars = regex.findall(r"[\p{L}\p{N}]", "".join(set(text)))
        printable = pc.utf8_is_printable(pa.array(chars, pa.string())).to_pylist()
        replacements = {
            ord(char): "?" for char, ok in zip(chars, printable, strict=True) if not ok
        }
        matches = self._pattern.finditer(text.translate(replacements))
        return [text[match.start() : match.end()] for match in matches]

    def _encode_pieces(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each piece's start offset and token count."""
        data, offsets = arrays.from_binary_array(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]], counts[vocab_ids >= 0] = (
            vocab_ids[vocab_ids >= 0],
            1,
        )

        buckets = np.where(counts > 1, np.searchsorted(_BUCKET_WIDTHS, counts), -1)
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            matrix = np.full((len(rows), width), _NO_RANK, np.int32)
            token_mask = np.arange(width) < counts[rows, None]
            matrix[token_mask] = ids[arrays.concat_ranges(starts[rows], counts[rows])]
            matrix = self._merge_rows(matrix)
            counts[rows] = (matrix != _NO_RANK).sum(axis=1)
            ids[arrays.concat_ranges(starts[rows], counts[rows])] = matrix[
                matrix != _NO_RANK
            ]

        long_rows = np.flatnonzero(buckets == len(_BUCKET_WIDTHS))
        pair_ranks = self._pairs.as_dict() if long_rows.size else {}
        for row in long_rows:
            merged_ids = _merge_long_row(
                ids[starts[row] : starts[row] + counts[row]], pair_ranks
            )
            ids[starts[row] : starts[row] + len(merged_ids)], counts[row] = (
                merged_ids,
                len(merged_ids),
            )
        return ids, starts, counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.uint64) << 32 | right.astype(np.uint64)
        return self._pairs[keys.ravel()].reshape(keys.shape)

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        result = np.full_like(matrix, _NO_RANK)
        tokens = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        ranks = self._rank(tokens, np.roll(tokens, -1, axis=1))
        source_rows = np.arange(len(matrix))
        while source_rows.size:
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            active = merged_ids != _NO_RANK
            width = tokens.shape[1]
            result[source_rows[~active], : width - 2] = tokens[~active, 1:-1]

            keep_mask = active[:, None] & (np.arange(width) != merge_pos[:, None] + 1)
            tokens, ranks = (
                values[keep_mask].reshape(-1, width - 1) for values in (tokens, ranks)
            )
            source_rows = source_rows[active]
            merge_pos = merge_pos[active]
            merged_ids = merged_ids[active]
            rows = np.arange(len(merge_pos))
            tokens[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos - 1] = self._rank(
                tokens[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self._rank(merged_ids, tokens[rows, merge_pos + 1])
        return result


def _merge_long_row(row: np.ndarray, pair_ranks: Mapping[int, int]) -> list[int]:
    """Apply BPE merges to a piece too long for any bucket, using a heap to avoid quadratic time."""
    tokens = [_NO_RANK, *row.tolist(), _NO_RANK]
    prev_pos = list(range(-1, len(tokens) - 1))
    next_pos = list(range(1, len(tokens) + 1))

    def get_pair_rank(pos: int) -> int:
        return pair_ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]], _NO_RANK)

    heap = sorted((get_pair_rank(pos), pos) for pos in range(len(row)))
    while heap[0][0] != _NO_RANK:
        rank, pos = heapq.heappop(heap)
        if rank == get_pair_rank(pos):
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos] = rank, _NO_RANK
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
    return [token for token in tokens if token != _NO_RANK]


def encode(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize each row's text into ``token_ids``, replacing any existing column of that name.

    No special tokens are added or recognised. Null or empty text yields no tokens, and duplicate
    rows are encoded identically.
    """
    encode_udf = frames.make_arrow_udf(
        codec.encode, "array<int>", 2 * frames.SLICE_BYTES
    )
    return documents.withColumn("token_ids", encode_udf(frames.text()))


def decode(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, replacing it if it already exists.

    A null or empty list yields empty bytes. A list containing a null or unknown id yields null.
    """
    decode_udf = frames.make_arrow_udf(codec.decode, "binary", 4 * frames.SLICE_BYTES)
    return encoded.withColumn("decoded", decode_udf(F.col("token_ids")))


def round_trip(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in one UDF, returning ``doc_id``, ``text``, ``token_ids`` and ``decoded``.

    Chaining ``encode`` and ``decode`` would keep a second Python worker alive for every task.
    """

    def encode_and_decode(texts: pa.Array):
        ids = codec.encode(texts)
        return ids, codec.decode(ids)

    schema = "token_ids array<int>, decoded binary"
    result_col = frames.make_arrow_udf(
        encode_and_decode, schema, 2 * frames.SLICE_BYTES
    )(F.col("text"))
    return (
        frames.select_texts(documents)
        .withColumn("coded", result_col)
        .select("doc_id", "text", "coded.*")
    )
