"""Vectorized word tokenization and hashing on UTF-8 bytes, without creating Python strings."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lastro.llm import arrays
from lastro.llm.arrays import GOLDEN_GAMMA, mix64

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_table(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of the byte values that match a character class."""
    return np.array(
        [bool(re.fullmatch(pattern, bytes([value]))) for value in range(256)]
    )


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space or U+0009 to U+000D)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class TokenizedTexts:
    """An array of non-null texts split into words, i.e. runs of bytes accepted by ``is_word_byte``.

    ``data`` holds the newline-terminated texts, which start at ``text_offsets``. Word ``k`` is
    ``data[starts[k]:ends[k]]``, and ``offsets`` gives each text's range of word indices.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = not_white_space,
    ):
        empty = pa.scalar("", texts.type)
        line_feed = pa.scalar("\n", texts.type)
        lines = pc.binary_join_element_wise(texts, empty, line_feed)
        self.data, self.text_offsets = arrays.from_binary_array(lines)
        self._inside = is_word_byte(self.data)
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning distinct binary values and each word's index."""
        offsets = arrays.lengths_to_offsets(self.ends - self.starts)
        encoded = arrays.to_binary_array(
            self.data[self._inside], offsets
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, processing it in 8-byte chunks."""
        chunks = arrays.unaligned_uint64_view(np.pad(self.data, (0, 8)))
        lengths = self.ends - self.starts
        heads = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads) + lengths.view(np.uint64) * GOLDEN_GAMMA

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        byte_offsets = 8 * arrays.concat_ranges(1, n_tail_chunks)
        tails = (
            chunks[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(mix64(tails) + byte_offsets.view(np.uint64)))
        return hashes


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams, in order, with per-text offsets.

    With ``keep_short``, a text of 1 to ``n - 1`` words is hashed as a single n-gram.
    """
    word_counts = np.diff(offsets)
    ngram_counts = np.maximum(word_counts - n + 1, (word_counts > 0) & keep_short)
    padded = np.pad(hashes, (0, n))
    ngram_hashes = hashes.copy()
    for shift in range(1, n):
        ngram_hashes = mix64(ngram_hashes) + padded[shift : shift + len(hashes)]

    short_texts = np.flatnonzero((ngram_counts > 0) & (word_counts < n))
    short_starts = offsets[short_texts]
    short_hashes = np.zeros(len(short_texts), np.uint64)
    for shift in range(n):
        short_hashes = mix64(short_hashes) + padded[short_starts + shift] * (
            shift < word_counts[short_texts]
        )
    ngram_hashes[short_starts] = short_hashes
    return ngram_hashes[
        arrays.concat_ranges(offsets[:-1], ngram_counts)
    ], arrays.lengths_to_offsets(ngram_counts)
