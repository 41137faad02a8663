"""Greedy WordPiece token counting with a linear-time longest-match automaton.

See Song et al., "Fast WordPiece Tokenization" (2021). The vocabulary is stored as a trie. When the
next byte has no transition, a failure link points to the node for the suffix that remains after
popping the longest matching pieces. Only the number of popped pieces is stored, so no byte is read
twice and no piece is materialized.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from lastro.llm import frames
from lastro.llm.arrays import segment_sums
from lastro.llm.words import TokenizedTexts

_WORD_START = b" "
_DEAD_STATE = -1


def read_pieces(path: str | Path) -> list[str]:
    """Load a vocabulary, marking word-initial pieces with a leading space.

    The file is either a SentencePiece ``.model`` or a text file with one word piece per line, where
    continuation pieces are prefixed with ``##``.
    """
    if Path(path).suffix != ".model":
        lines = Path(path).read_text(encoding="utf-8").split()
        return [line[2:] if line.startswith("##") else f" {line}" for line in lines]
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    return [
        model.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]


class PieceAutomaton:
    """A byte-level trie of word pieces, with a failure link and a popped-piece count per node."""

    def __init__(self, pieces: Iterable[str]):
        vocab = {piece.encode() for piece in pieces if piece}
        prefixes = {piece[:end] for piece in vocab for end in range(len(piece) + 1)}
        by_depth = sorted(
            prefixes | {b"", _WORD_START}, key=lambda prefix: (len(prefix), prefix)
        )
        nodes = {prefix: node for node, prefix in enumerate(by_depth)}
        self._start = nodes[_WORD_START]
        self._edges = {
            nodes[p[:-1]] << 8 | p[-1]: node for p, node in nodes.items() if p
        }
        self._links = [_DEAD_STATE] * len(nodes)
        self._pops = [0] * len(nodes)
        for prefix in by_depth[1:]:
            node, parent = nodes[prefix], nodes[prefix[:-1]]
            if prefix in vocab:
                self._links[node], self._pops[node] = 0, 1
                continue
            link = self._links[parent]
            pops = self._pops[parent]
            while link != _DEAD_STATE and link << 8 | prefix[-1] not in self._edges:
                link, pops = self._links[link], pops + self._pops[link]
            if link != _DEAD_STATE:
                self._links[node], self._pops[node] = (
                    self._edges[link << 8 | prefix[-1]],
                    pops,
                )

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        get_child = self._edges.get
        links = self._links
        pops = self._pops
        node, n_pieces = self._start, 0
        for byte in word:
            while (child := get_child(node << 8 | byte)) is None:
                node, n_pieces = links[node], n_pieces + pops[node]
                if node == _DEAD_STATE:
                    return 0
            node = child
        while node > 0:
            node, n_pieces = links[node], n_pieces + pops[node]
        return 0 if node == _DEAD_STATE else n_pieces


def count_tokens(documents: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    Words are split on ASCII whitespace and may be of any length. A word that cannot be tokenized
    counts as one unknown token. Null and empty texts have zero counts; duplicate rows and rows
    with a null id are counted like any other.
    """
    automaton = PieceAutomaton(pieces)

    def count_batch(texts: pa.Array):
        words = TokenizedTexts(texts)
        distinct_words, indices = words.distinct()
        n_pieces = np.fromiter(
            map(automaton.count, distinct_words.to_pylist()), np.int64
        )[indices]
        n_unknown = segment_sums(n_pieces == 0, words.offsets)
        return (
            words.counts,
            segment_sums(n_pieces, words.offsets) + n_unknown,
            n_unknown,
        )

    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    counts = frames.make_arrow_udf(count_batch, schema, 4 * frames.SLICE_BYTES)(
        frames.text()
    )
    return documents.select(frames.doc_id(), counts.alias("counts")).select(
        "doc_id", "counts.*"
    )
