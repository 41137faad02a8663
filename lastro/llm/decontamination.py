"""Detect verbatim, edited and paraphrased copies of benchmark items in training documents.

1. Count the items' words across the corpus. An n-gram is a seed if its words are too rare to
   co-occur by chance, or if it is the rarest in a span long enough to count as a match. The
   n-gram's own frequency is unreliable because every leaked copy inflates it.
2. Prefilter document n-grams with a Bloom filter and join them to the seeds. Each hit defines a
   candidate window, once per family (the items of equal length that share the seed).
3. Extract the passages in those windows and score each distinct passage against every item in its
   families using Smith-Waterman alignment.

Words are lowercased runs of letters and digits, so matching ignores case and punctuation.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.llm import arrays, frames
from lastro.llm.alignment import MATCH_SCORE, smith_waterman
from lastro.llm.words import TokenizedTexts, byte_table, hash_ngrams
from lastro.operators.relational import join_null_safe
from lastro.runtime import materialize

# False-positive budget across all seeds: one chance hit per this many corpus words.
WORDS_PER_CHANCE_HIT = 1000
# Alignment score bounds, in words: lower scores may be chance; higher ones always count as a match.
LEAST_WORDS, ENOUGH_WORDS = 8, 13

_ROW_KEY_COLUMNS = ["doc_id", "row_key"]
_IS_WORD_BYTE = byte_table(rb"[a-z0-9\x80-\xff]")
_MAX_FILTER_CELLS = 1 << 22


def find_benchmark_matches(
    documents: DataFrame,
    items: DataFrame,
    ngram_size: int = 3,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``score`` per match of an item (``item_id``, ``text``).

    A matching word scores +2; a substitution, insertion or deletion scores -1. ``score`` is the
    alignment score as a fraction of an exact match. A match must reach ``threshold``, with the
    cutoff clamped between the scores of ``LEAST_WORDS`` (or the whole item) and ``ENOUGH_WORDS``
    matching words. A passage shared by many items, like a question template, is scored against each.

    Null texts and texts under ``ngram_size`` words never match. Duplicate rows count once. Texts
    with a duplicate or null id are scored separately and distinguished by ``row_key``.
    """
    texts = frames.select_texts(documents)

    def tokenize_items(ids: pa.Array, batch: pa.Array):
        hashes, offsets = _hash_words(batch)
        ngrams = hash_ngrams(hashes, offsets, ngram_size)
        return ids, _to_int64_list_array(hashes, offsets), _to_int64_list_array(*ngrams)

    id_type = items.select("item_id").dtypes[0][1]
    schema = f"item_id {id_type}, words array<bigint>, grams array<bigint>"
    tokenized = frames.map_slices(
        items.select("item_id", frames.text()), tokenize_items, schema
    )
    tokenized = materialize(
        tokenized.filter(F.size("grams") > 0).withColumn("item", F.xxhash64("words"))
    )
    distinct_items = tokenized.select("item", "words", "grams").distinct()

    seeds, family_items = _group_seeds_by_family(
        materialize(_select_seed_ngrams(texts, distinct_items, ngram_size))
    )
    candidate_windows = materialize(_find_candidate_windows(texts, seeds, ngram_size))
    passages = materialize(_extract_passages(texts, candidate_windows))
    pairs = _pairs(passages, family_items).join(distinct_items, "item")

    def align(words: pa.Array, passages: pa.Array, *passthrough: pa.Array):
        return (
            *passthrough,
            pc.list_value_length(words),
            smith_waterman(words, passages),
        )

    schema = "excerpt bigint, item bigint, length int, points int"
    aligned = frames.map_slices(
        pairs.select("words", "passage", "excerpt", "item"), align, schema
    )
    length = F.col("length")
    word_score = F.col("points") / MATCH_SCORE
    cutoff = F.greatest(length * threshold, F.lit(LEAST_WORDS))
    matches = aligned.filter(word_score >= F.least(cutoff, length, F.lit(ENOUGH_WORDS)))
    matches = matches.join(passages.select("excerpt", *_ROW_KEY_COLUMNS), "excerpt")
    matches = matches.join(tokenized.select("item", "item_id").distinct(), "item")
    return matches.groupBy("doc_id", "item_id", "row_key").agg(
        F.max(word_score / length).alias("score")
    )


def score_contamination(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return each row's ``contaminated`` flag and item count from ``find_benchmark_matches``.

    ``item_id`` and ``score`` describe the best match, with ties broken by highest id. They are null
    and 0 for a clean document.
    """
    matches = find_benchmark_matches(documents, items, **options).groupBy(
        _ROW_KEY_COLUMNS
    )
    best_match = F.max(F.struct("score", "item_id"))
    matches = matches.agg(F.count("*").alias("n_items"), best_match.alias("best"))
    return join_null_safe(
        documents.select(frames.doc_id(), frames.row_key()), matches, _ROW_KEY_COLUMNS
    ).select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        F.zeroifnull("best.score").alias("score"),
    )


def decontaminate(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop rows flagged by ``find_benchmark_matches`` and return the rest unchanged."""
    contaminated_keys = materialize(
        find_benchmark_matches(documents, items, **options).select("row_key").distinct()
    )
    return frames.filter_by_ids(documents, contaminated_keys, "anti", frames.row_key())


class _BloomFilter:
    """A Bloom filter (at most 32 MB) over a materialized hash column, used to prefilter joins."""

    _BIT_SHIFTS = (32, 38, 44, 50)

    def __init__(self, hashes: DataFrame):
        size = min(_MAX_FILTER_CELLS, 4 << hashes.count().bit_length())
        name = hashes.columns[0]
        bitmask_sql = " | ".join(
            f"(1L << int(({name} >> {shift}) & 63))" for shift in self._BIT_SHIFTS
        )
        cell_index = F.col(name).bitwiseAND(size - 1)
        cells = hashes.groupBy(cell_index).agg(F.bit_or(F.expr(bitmask_sql))).toArrow()
        self._cells = np.zeros(size, np.uint64)
        self._cells[cells[0].to_numpy()] = cells[1].to_numpy().view(np.uint64)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that may be in the filter, including false positives."""
        cells = self._cells[hashes.view(np.int64) & (len(self._cells) - 1)]
        indices = np.flatnonzero(cells)
        for shift in self._BIT_SHIFTS:
            indices = indices[
                cells[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
            ]
        return indices


def _select_seed_ngrams(
    texts: DataFrame, distinct_items: DataFrame, ngram_size: int
) -> DataFrame:
    """Select the seed n-grams for each item, along with their ``position`` in it.

    Seeds are an item's rare n-grams, its rarest third, and the rarest in each ``LEAST_WORDS``-word
    span. This ensures a long enough verbatim span is found, however common its words are.
    """
    entries = F.posexplode(F.arrays_zip("words", "grams")).alias("position", "at")
    words = distinct_items.select("item", F.size("words").alias("length"), entries)
    words = words.select("item", "length", "position", "at.*")
    words = materialize(words.withColumnsRenamed({"words": "word", "grams": "gram"}))

    item_window = Window.partitionBy("item")
    position_window = item_window.orderBy("position")
    max_offset = max(LEAST_WORDS - ngram_size, 0)
    surprisal = F.sum("surprise").over(position_window.rowsBetween(0, ngram_size - 1))
    ngrams = (
        _with_surprisal(words, texts)
        .withColumn("bits", surprisal)
        .dropna(subset="gram")
    )
    max_surprisal = F.max("bits").over(position_window.rowsBetween(0, max_offset))
    starts_full_span = F.col("position") + LEAST_WORDS <= F.col("length")
    ngrams = ngrams.withColumn("peak", F.when(starts_full_span, max_surprisal))
    ngrams = ngrams.withColumn(
        "lowest_peak", F.min("peak").over(position_window.rowsBetween(-max_offset, 0))
    )

    ngrams = ngrams.withColumn(
        "rank", F.percent_rank().over(item_window.orderBy(F.desc("bits")))
    )
    is_rare = F.col("bits") >= math.log2(WORDS_PER_CHANCE_HIT * (words.count() + 1))
    is_locally_rare = (F.col("rank") <= 1 / 3) | (F.col("bits") >= F.col("lowest_peak"))
    return ngrams.filter(is_rare | is_locally_rare).select(
        "gram", "item", "length", "position"
    )


def _group_seeds_by_family(seeds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one row per seed and ``family`` of equal-length items, and a family-to-item mapping.

    Each seed records its position range across the items. Seeds of the same items share a family.
    """
    seed_keys = ["gram", "length"]
    position_range = F.min("position").alias("first"), F.max("position").alias("last")
    family = F.expr("bit_xor(DISTINCT item)").alias("family")
    family_seeds = materialize(seeds.groupBy(seed_keys).agg(family, *position_range))
    return family_seeds, materialize(
        seeds.join(family_seeds, seed_keys).select("family", "item").distinct()
    )


def _with_surprisal(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``surprise``, the surprisal in bits of each ``word`` based on its corpus frequency."""
    bloom_filter = _BloomFilter(words.select("word"))

    def count_words(batch: pa.Array):
        hashes, _ = _hash_words(batch)
        unique_hashes, counts = np.unique(
            hashes[bloom_filter.passing(hashes)].view(np.int64), return_counts=True
        )
        return [*unique_hashes.tolist(), None], np.append(
            counts, len(hashes) - counts.sum()
        )

    schema = "word bigint, n bigint"
    counts = frames.map_slices(
        texts.select("text"), count_words, schema, 4 * frames.SLICE_BYTES
    )
    counts = materialize(counts.groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    surprisal = F.log2((total + 1) / (F.zeroifnull("n") + 1))
    return words.join(counts, "word", "left").withColumn("surprise", surprisal)


def _find_candidate_windows(
    texts: DataFrame, seeds: DataFrame, ngram_size: int
) -> DataFrame:
    """Return candidate ``windows`` (family and word range) for each ``row_key`` with seed hits."""
    bloom_filter = _BloomFilter(seeds.select("gram"))

    def find_hits(keys: pa.Array, batch: pa.Array):
        ngrams, offsets = hash_ngrams(*_hash_words(batch), ngram_size)
        indices = bloom_filter.passing(ngrams)
        rows = np.searchsorted(offsets, indices, "right") - 1
        return keys.take(rows), ngrams[indices].view(np.int64), indices - offsets[rows]

    keyed_texts = texts.select(frames.row_key(), "text")
    hits = frames.map_slices(
        keyed_texts, find_hits, "row_key bigint, gram bigint, place bigint"
    )
    length = F.col("length")
    first_bucket, last_bucket = (
        F.floor((F.col("place") - F.col(bound)) / length) for bound in ("last", "first")
    )
    buckets = join_null_safe(hits, seeds, ["gram"], "inner").select(
        "row_key",
        "family",
        "length",
        F.explode(F.sequence(first_bucket, last_bucket)).alias("stretch"),
    )
    # The item starts in bucket ``stretch``. Pad each side by one item length to allow insertions.
    start = (F.col("stretch") - 1) * length
    window = F.struct("family", start.alias("start"), (start + 4 * length).alias("end"))
    return (
        buckets.distinct()
        .groupBy("row_key")
        .agg(F.collect_list(window).alias("windows"))
    )


def _extract_passages(texts: DataFrame, candidate_windows: DataFrame) -> DataFrame:
    """Extract the ``passage`` in each window and add its content hash as ``excerpt``."""

    def slice_windows(
        ids: pa.Array, keys: pa.Array, batch: pa.Array, windows: pa.Array
    ):
        hashes, offsets = _hash_words(batch)
        rows = np.repeat(np.arange(len(ids)), pc.list_value_length(windows).to_numpy())
        families, *bounds = pc.list_flatten(windows).flatten()
        starts, ends = (
            np.clip(bound.to_numpy(), 0, np.diff(offsets)[rows]) for bound in bounds
        )
        words = hashes[arrays.concat_ranges(offsets[rows] + starts, ends - starts)]
        passages = _to_int64_list_array(words, arrays.lengths_to_offsets(ends - starts))
        return ids.take(rows), keys.take(rows), families, passages

    candidates = frames.filter_by_ids(
        texts, candidate_windows.select("row_key"), "semi", frames.row_key()
    )
    candidates = join_null_safe(
        candidates.select("doc_id", frames.row_key(), "text"),
        candidate_windows,
        ["row_key"],
        "inner",
    )
    schema = "doc_id bigint, row_key bigint, family bigint, passage array<bigint>"
    return frames.map_slices(candidates, slice_windows, schema).withColumn(
        "excerpt", F.xxhash64("passage")
    )


def _pairs(passages: DataFrame, family_items: DataFrame) -> DataFrame:
    """Pair each distinct passage with every ``item`` in its families, without duplicates.

    Pairs are built from two hashes and partitioned by both to avoid skew from large families.
    """
    pairs = passages.select("excerpt", "family").distinct().join(family_items, "family")
    distinct_passages = passages.select("excerpt", "passage").distinct()
    return pairs.select("excerpt", "item").distinct().join(distinct_passages, "excerpt")


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    words = TokenizedTexts(
        pc.replace_substring_regex(casefolded, r"[^\x00-\x7f\pL\pN\pM]", " "),
        _IS_WORD_BYTE.take,
    )
    return words.hashes(), words.offsets


def _to_int64_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.to_list_array(hashes.view(np.int64), offsets)
