"""Near-duplicate detection using SuperMinHash, LSH banding, Jaccard verification and union-find.

1. Compute a signature and a shingle set digest for each text, and deduplicate identical sets.
2. Cluster texts that share an LSH band and have similar signatures into candidate groups.
3. Rescan the candidates for their full shingle sets, and link them by exact Jaccard similarity.

Texts are never shuffled, and no step materializes all pairs in a bucket or candidate group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm import arrays, frames
from lastro.llm.grouping import find_components, link_within_groups
from lastro.llm.words import TokenizedTexts, hash_ngrams
from lastro.operators.relational import join_null_safe
from lastro.runtime import materialize

SLOTS = 240
# Maximum false negative rate: the probability that a pair exactly at the threshold shares no band.
MISS_RATE = 1e-5

_EMPTY_SLOT = np.iinfo(np.uint64).max
_CHUNK_ROWS = 16
_CHUNK_COLUMNS = 4096


def near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Texts are ASCII-lowercased and split on ASCII whitespace. Documents are linked if the Jaccard
    similarity of their shingle sets is at least ``threshold``. ``component_id`` is the minimum id
    in the connected component, and that document is marked ``kept``.

    A text shorter than a shingle counts as one shingle. Rows with null or empty text, or a null id,
    are never linked and always kept. Rows that share an id are treated as one document, which can
    be linked through any of its texts.
    """
    if shingle_words < 1 or not 0.05 <= threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold between 0.05 and 1"
        )
    texts = frames.select_texts(documents)

    def compute_sketches(ids: pa.Array, batch: pa.Array):
        shingles, offsets = build_shingle_sets(batch, shingle_words)
        digest_terms = shingles.view(np.int64), arrays.mix64(shingles).view(np.int64)
        sums = [arrays.segment_sums(hashes, offsets) for hashes in digest_terms]
        signatures = super_minhash(shingles, offsets).astype(np.uint8).ravel()
        packed = arrays.to_binary_array(signatures, SLOTS * np.arange(len(offsets)))
        return ids, np.diff(offsets), *sums, packed

    def pack_shingle_sets(ids: pa.Array, batch: pa.Array):
        return ids, arrays.to_binary_array(*build_shingle_sets(batch, shingle_words))

    schema = (
        "id bigint, n_shingles bigint, sum bigint, mixed_sum bigint, payload binary"
    )
    sketches = materialize(frames.map_slices(texts, compute_sketches, schema))
    valid_sketches = sketches.filter(
        F.col("id").isNotNull() & (F.col("n_shingles") > 0)
    )
    digest_cols = ["n_shingles", "sum", "mixed_sum"]
    min_aggs = F.min("id").alias("id"), F.min("payload").alias("payload")
    unique_sketches = materialize(valid_sketches.groupBy(digest_cols).agg(*min_aggs))
    exact_duplicates = join_null_safe(
        valid_sketches,
        unique_sketches.select(*digest_cols, F.col("id").alias("other")),
        digest_cols,
    )
    exact_duplicates = exact_duplicates.filter(F.col("id") != F.col("other")).select(
        "id", "other"
    )

    candidate_groups = materialize(_find_candidate_groups(unique_sketches, threshold))
    candidate_texts = frames.filter_by_ids(texts, candidate_groups.select("id"), "semi")
    shingle_sets = materialize(
        frames.map_slices(
            candidate_texts, pack_shingle_sets, "id bigint, payload binary"
        ).distinct()
    )
    roots = find_components(
        link_within_groups(
            candidate_groups, shingle_sets, _JaccardSimilarity(threshold)
        ).union(exact_duplicates)
    )

    component_id = F.coalesce("root", "id")
    return sketches.join(roots, F.col("id") == F.col("node"), "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, unchanged.

    Rows that share an id are deduplicated to one with the maximum text value. Rows with a null id
    are all kept.
    """
    decisions = near_duplicates(documents, shingle_words, threshold).dropna(
        subset="doc_id"
    )
    decisions = decisions.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(decisions.filter(~F.col("kept") | (F.col("count") > 1)))
    repeated_rows = frames.filter_by_ids(
        documents, duplicate_ids.filter("kept").select("doc_id"), "semi"
    )
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), frames.text()).alias("row")
    )
    unique_rows = frames.filter_by_ids(
        documents, duplicate_ids.select("doc_id"), "anti"
    )
    return unique_rows.union(deduplicated.select("row.*"))


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and their offsets."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    shingles, offsets = hash_ngrams(
        words.hashes(), words.offsets, shingle_words, keep_short=True
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], arrays.lengths_to_offsets(is_first)[offsets]


def super_minhash(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a signature of ``SLOTS`` minima for each set. See Ertl, "SuperMinHash" (2017).

    Each element generates its own permutation of the slots, and its candidate value for the j-th
    slot is j plus a random fraction. All permutations advance one step at a time. A set terminates
    early once all its slots are filled, since no later value can be smaller. Large sets finish
    after the first step.
    """
    minima = np.full((len(offsets) - 1, SLOTS), _EMPTY_SLOT)
    set_ids = arrays.segment_ids(offsets)
    rng_states = elements
    is_active = np.diff(offsets) > 0
    permutations = starts = None
    for step in range(SLOTS):
        rng_states = rng_states + arrays.GOLDEN_GAMMA
        random_bits = arrays.mix64(rng_states)
        slots = step + ((random_bits & 0xFFFFFF) * (SLOTS - step) >> 24).view(np.int64)
        if step:
            swap_indices = starts + slots
            slots, permutations[swap_indices] = (
                permutations[swap_indices],
                permutations[starts + step],
            )
        np.minimum.at(
            minima.ravel(), set_ids * SLOTS + slots, step << 40 | random_bits >> 24
        )

        is_active[is_active] = minima[is_active].max(axis=1) == _EMPTY_SLOT
        active_indices = np.flatnonzero(is_active[set_ids])
        if not active_indices.size:
            break
        set_ids = set_ids[active_indices]
        rng_states = rng_states[active_indices]
        if step:
            starts = starts[active_indices]
        else:
            starts = SLOTS * np.arange(len(active_indices))
            permutations = np.tile(
                np.arange(SLOTS, dtype=np.uint8), len(active_indices)
            )
            permutations[starts + slots[active_indices]] = 0
    return minima


def _find_candidate_groups(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return near-duplicate candidates, each in the same ``group`` as all its potential matches."""
    widths = range(1, SLOTS + 1)
    band_width = max(
        w for w in widths if (1 - threshold**w) ** (SLOTS // w) <= MISS_RATE
    )
    bands = [
        F.xxhash64(F.lit(start), F.substring("payload", start + 1, band_width))
        for start in range(0, SLOTS - band_width + 1, band_width)
    ]
    buckets = sketches.select(F.explode(F.array(bands)).alias("group"), "id")
    bucket_sizes = buckets.groupBy("group").count().filter(F.col("count") > 1)
    collisions = materialize(join_null_safe(buckets, bucket_sizes, ["group"], "inner"))
    # A text that others were copied from falls in the largest buckets, so it becomes their pivot.
    centralities = materialize(
        collisions.groupBy("id").agg(F.sum("count").alias("centrality"))
    )
    entries = collisions.select("group", "id", F.lit(SLOTS).alias("bytes")).join(
        centralities, "id"
    )
    candidate_edges = link_within_groups(
        entries, sketches.select("id", "payload"), _SignatureSimilarity(threshold)
    )

    roots = find_components(candidate_edges)
    members = roots.select("root", "node").union(
        roots.select("root", "root").distinct()
    )
    members = members.toDF("group", "id").join(centralities, "id").join(sketches, "id")
    return members.select(
        "group", "id", "centrality", (8 * F.col("n_shingles")).alias("bytes")
    )


@dataclass(frozen=True)
class _SignatureSimilarity:
    """Matches signatures with similarity at most five standard deviations below the threshold."""

    threshold: float

    def unpack(self, payloads: pa.Array) -> np.ndarray:
        return arrays.from_binary_array(payloads)[0].reshape(-1, SLOTS)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        expected = SLOTS * self.threshold
        matches = np.bitwise_count((left == right).view(np.uint64)).sum(
            axis=-1, dtype=np.uint8
        )
        return matches >= math.floor(
            expected - 5 * math.sqrt(expected * (1 - self.threshold)) - 1
        )

    def tile(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        chunk_starts = range(0, len(left), _CHUNK_ROWS)
        return np.vstack(
            [self.pairs(left[i : i + _CHUNK_ROWS, None], right) for i in chunk_starts]
        )


@dataclass(frozen=True)
class _JaccardSimilarity:
    """Matches sets whose Jaccard similarity meets the threshold, using integer arithmetic."""

    threshold: float

    def unpack(self, payloads: pa.Array) -> np.ndarray:
        shingles, offsets = arrays.from_binary_array(payloads, np.uint64)
        return np.fromiter(np.split(shingles, offsets[1:-1]), object)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersections = map(partial(np.intersect1d, assume_unique=True), left, right)
        return self._reach(
            _set_sizes(intersections), _set_sizes(left) + _set_sizes(right)
        )

    def tile(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare all pairs by multiplying incidence matrices of the shingles on both sides."""
        sizes = _set_sizes([*left, *right])
        shingles = np.concatenate([*left, *right])
        order = np.argsort(shingles)
        set_ids = arrays.segment_ids(arrays.lengths_to_offsets(sizes))[order]
        runs = arrays.run_offsets(shingles[order])
        left_counts = arrays.segment_sums(set_ids < len(left), runs)
        total_counts = np.diff(runs)
        shared_runs = np.flatnonzero((left_counts > 0) & (left_counts < total_counts))

        intersection_sizes = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, len(shared_runs), _CHUNK_COLUMNS):
            chunk = shared_runs[start : start + _CHUNK_COLUMNS]
            columns = np.repeat(np.arange(len(chunk)), total_counts[chunk])
            incidence = np.zeros((len(sizes), len(chunk)), np.float32)
            incidence[
                set_ids[arrays.concat_ranges(runs[chunk], total_counts[chunk])], columns
            ] = 1
            intersection_sizes += (
                incidence[: len(left)] @ incidence[len(left) :].T
            ).astype(np.int64)
        return self._reach(
            intersection_sizes, sizes[: len(left), None] + sizes[len(left) :]
        )

    def _reach(
        self, intersection_sizes: np.ndarray, summed_sizes: np.ndarray
    ) -> np.ndarray:
        min_ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersection_sizes * min_ratio.denominator
            >= (summed_sizes - intersection_sizes) * min_ratio.numerator
        )


def _set_sizes(sets) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64)
