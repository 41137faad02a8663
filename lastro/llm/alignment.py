"""Vectorized Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lastro.llm import arrays

MATCH_SCORE = 2
MISMATCH_PENALTY = 1
GAP_PENALTY = 1


def smith_waterman(items: pa.Array, passages: pa.Array) -> np.ndarray:
    """Return the best local alignment score for each pair of word hash lists.

    Pairs are bucketed by item length, padded into a matrix and processed one item word at a time.
    Because the gap penalty is linear, a cumulative maximum resolves the gaps within each DP row.
    """
    inputs = [arrays.from_list_array(lists) for lists in (items, passages)]
    length_buckets = np.frexp(np.diff(inputs[0][1]))[1]
    scores = np.zeros(len(items), np.int32)
    for bucket in np.unique(length_buckets):
        indices = np.flatnonzero(length_buckets == bucket)
        (query, query_mask), (target, target_mask) = (
            _pad_segments(*x, indices) for x in inputs
        )
        row = np.zeros((len(indices), target.shape[1] + 1), np.int32)
        best = np.zeros_like(row)
        gap_costs = GAP_PENALTY * np.arange(target.shape[1], dtype=np.int32)
        for words, is_valid in zip(query.T, query_mask.T, strict=True):
            is_match = (target == words[:, None]) & target_mask & is_valid[:, None]
            diagonal = row[:, :-1] + np.where(
                is_match, np.int32(MATCH_SCORE), np.int32(-MISMATCH_PENALTY)
            )
            partial_scores = np.maximum(
                np.maximum(diagonal, row[:, 1:] - GAP_PENALTY), 0
            )
            row[:, 1:] = (
                np.maximum.accumulate(partial_scores + gap_costs, axis=1) - gap_costs
            )
            np.maximum(best, row, out=best)
        scores[indices] = best.max(axis=1)
    return scores


def _pad_segments(values: np.ndarray, offsets: np.ndarray, indices: np.ndarray):
    lengths = offsets[indices + 1] - offsets[indices]
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded = np.zeros(mask.shape, values.dtype)
    padded[mask] = values[arrays.concat_ranges(offsets[indices], lengths)]
    return padded, mask
