"""Vocabulary and smoothed probabilities for an interpolated trigram model.

Each order is interpolated with the next lower one:
P(w | h) = (c(h w) + a(h) P(w | shorter h)) / (c(h) + a(h)).
As in Witten-Bell smoothing, a(h) grows with the number of distinct words after h. It is estimated
by Heaps' law from word counts alone, so all trigrams that end in the same two words can be smoothed
and stored independently of the rest. The lowest order is the add-one unigram model.

A trigram u v w is stored in the order v, w, u, so its bigram is a prefix of its trie path.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lastro.llm import arrays
from lastro.llm.ngram_trie import (
    NARROW,
    WIDE,
    WORD_MASK,
    Trie,
    pack_ids,
    prefix_run_offsets,
    unpack_ids,
)
from lastro.llm.words import TokenizedTexts

# Reserved ids for a text boundary (start or end) and for rare or out-of-vocabulary words.
BORDER, RARE = 0, 1
FIRST_WORD = 2

HEAPS_FACTOR = 8.0
HEAPS_EXPONENT = 0.75


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(pc.ascii_lower(texts))
    return words.hashes(), words.offsets


def rare_trigram_mask(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the trigrams that contain the ``RARE`` id."""
    prev1, word, prev2 = _extract_trigrams(
        np.minimum(ids, FIRST_WORD).astype(np.int8), offsets
    )
    return (prev1 == RARE) | (word == RARE) | (prev2 == RARE)


class Vocabulary:
    """Frequent words sorted by descending count, plus count histograms for all other words.

    A histogram has two rows: counts in descending order and the number of words with each count.
    Words in ``joined_histogram`` get ids after the frequent words, in the same order, so a word's
    count can be derived from its id.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        counts: np.ndarray,
        n_texts: int,
        joined_histogram: np.ndarray,
        rare_histogram: np.ndarray,
    ):
        n_rare_words = int(rare_histogram[1].sum())
        n_rare_tokens = int(rare_histogram[0] @ rare_histogram[1])
        ids = np.arange(FIRST_WORD, FIRST_WORD + len(hashes), dtype=np.int32)
        self.ids = arrays.HashTable(hashes, ids, RARE)
        self.counts = np.append([n_texts, n_rare_tokens], counts)
        self.joined_words = int(joined_histogram[1].sum())
        self._joined_counts, self._joined_ends = joined_histogram[0], len(
            self.counts
        ) + np.cumsum(joined_histogram[1])
        self.tokens = int(self.counts.sum() + joined_histogram[0] @ joined_histogram[1])
        n_words = len(hashes) + self.joined_words + n_rare_words
        self.denominator = self.tokens + (n_texts > 0) + n_words + 1
        self.rare_mass = n_rare_tokens + n_rare_words + 1
        fits_narrow_key = len(self.counts) + self.joined_words - 1 <= WORD_MASK
        self.key_type, self.id_type = (
            (NARROW, np.int32) if fits_narrow_key else (WIDE, np.int64)
        )

    def trigrams(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a packed trigram for each word and each end of text, with per-text offsets."""
        trigrams = pack_ids(*_extract_trigrams(ids, offsets), self.key_type)
        return trigrams, offsets + np.arange(len(offsets))

    def count(self, ids: np.ndarray) -> np.ndarray:
        counts = self.counts.take(ids, mode="clip")
        is_joined = ids >= len(self.counts)
        bin_indices = np.searchsorted(self._joined_ends, ids[is_joined], "right")
        counts[is_joined] = self._joined_counts[bin_indices]
        return counts

    def unigram(self, ids: np.ndarray) -> np.ndarray:
        return (
            np.where(ids == RARE, self.rare_mass, self.count(ids) + 1)
            / self.denominator
        )

    def smooth(self, trigrams: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the log10 probabilities and backoff weights to store in the trie.

        ``trigrams`` must be sorted ascending and include every trigram of each bigram present.

        ``backoff`` is the weight that a bigram gives the lower order when it is the context of the
        next word. Scoring always applies it, so ``trigram`` is the probability divided by it.
        """
        prev1, word, prev2 = unpack_ids(trigrams)
        bigram_offsets = prefix_run_offsets([prev1, word], 2)
        left = prev1[bigram_offsets[:-1]]
        right = word[bigram_offsets[:-1]]
        bigram_counts = arrays.segment_sums(counts, bigram_offsets)
        prior = _prior_weight(context_counts := self.count(left))
        bigram_prob = (bigram_counts + prior * self.unigram(right)) / (
            context_counts + prior
        )
        prior = self._pair_prior(left, right)
        backoff = np.where(right == BORDER, 1, prior / (bigram_counts + prior))
        scaled_counts = np.where(
            prev1 == BORDER, 0, counts / self._pair_prior(prev2, prev1)
        )
        trigram_score = scaled_counts + np.repeat(bigram_prob, np.diff(bigram_offsets))
        fields = {"bigram": bigram_prob, "backoff": backoff, "trigram": trigram_score}
        return {name: np.log10(values) for name, values in fields.items()}

    def look_up(self, trie: Trie, trigrams: np.ndarray) -> np.ndarray:
        """Score trigrams sorted in ascending order. A text's scores sum to its log10 probability."""
        prev1, word, _ = unpack_ids(trigrams)
        _, bigram_nodes, trigram_nodes = trie.nodes(trigrams)
        prior = _prior_weight(context_counts := self.count(prev1))
        scores = np.log10(prior / (context_counts + prior) * self.unigram(word))
        scores = trie.values(
            "trigram", trigram_nodes, trie.values("bigram", bigram_nodes, scores)
        )
        return scores + trie.values("backoff", bigram_nodes, 0.0)

    def _pair_prior(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return _prior_weight(self.count(left) / max(self.tokens, 1) * self.count(right))


def _extract_trigrams(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.pad(np.insert(ids, offsets[1:], BORDER), (2, 0))
    return ids[1:-1], ids[2:], np.where(ids[1:-1] == BORDER, BORDER, ids[:-2])


def _prior_weight(occurrences: np.ndarray) -> np.ndarray:
    return HEAPS_FACTOR * (1.0 + occurrences) ** HEAPS_EXPONENT
