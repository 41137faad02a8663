"""Train a trigram language model on a full corpus and score texts with it.

N-grams are not pruned, so the model grows with the corpus. It is stored as a folder of size-bounded
Elias-Fano tries, one per shard. N-grams are hash-partitioned on their last two words, which spreads
even the most frequent word across all shards. Scoring shuffles each text's n-grams to the shards
and aggregates the partial sums, so no task or broadcast ever holds the full model. A large corpus
is scored in a few passes, so that only a subset of its n-grams is on disk at a time.

Every word seen at least twice has its own id, with no limit on vocabulary size. Ids of the most
frequent words are broadcast, and the rest are joined from a lookup table. Singletons and unseen
words share one id in the n-grams, whose probability is divided among them using their exact counts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm import arrays, frames, id_blocks, parcels, smoothing
from lastro.llm.ngram_trie import (
    WORD_BITS,
    WORD_MASK,
    Trie,
    pack_ids,
    unpack_ids,
    write_trie,
)
from lastro.llm.parcels import Entries, ShuffleRoute, compress_byte_planes, unpack
from lastro.llm.smoothing import BORDER, RARE, Vocabulary
from lastro.operators.ordered import number_rows
from lastro.operators.relational import union_all
from lastro.runtime import (
    materialize_and_clean_up,
    materialize,
    release,
    release_shuffles,
    create_scratch_folder,
)
from lastro.sources.files import Folder

# Arrow batches of this size just fill a slice. Larger ones use more memory in the JVM and Python.
BATCH_BYTES = 5_900_000
# Words below this count are used to estimate out-of-vocabulary probabilities.
MIN_COUNT = 2

_WORD_COUNTS_SCHEMA = "word bigint, n bigint"
_WORD_IDS_SCHEMA = "word bigint, id bigint"
_SLICE_BYTES = 6 << 20
_LOOKUP_BATCH_SIZE = 1 << 16
# Each scoring pass (wave) reads the full model, so their number is capped and their size grows
# with the corpus.
_WAVE_BLOCKS, _MOST_WAVES = 256, 4
# Partial scores are shuffled as fixed-point integers so that their sums are order-independent.
_FIXED_POINT_SCALE = 10_000


@dataclass(frozen=True)
class LanguageModel:
    """A persisted trigram model. Words seen fewer than ``min_count`` times are treated as rare.

    Words seen at least ``frequent_count`` times are broadcast; those in between use a lookup join.
    """

    folder: str
    shards: int
    min_count: int
    frequent_count: int
    shared: Broadcast[Vocabulary]

    @property
    def vocabulary(self) -> Vocabulary:
        """The broadcast vocabulary, shared by all steps so that each does not store its own copy."""
        return self.shared.value

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        prev_word, word, _ = unpack_ids(trigrams)
        return _hash_bucket((prev_word << WORD_BITS) + word, self.shards)

    def trie_file(self, shard: int) -> str:
        return f"{self.folder}/tries/{shard}.arrow"


def train_language_model(
    documents: DataFrame,
    folder: str | None = None,
    max_frequent_words: int = 1_000_000,
    shard_tokens: int = 1_000_000,
) -> LanguageModel:
    """Train on the ``text`` column and write the model to a new folder or to scratch space.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. A
    null or empty text has only that token, and duplicate rows are counted each time. A model
    trained on no rows scores every text 0. ``max_frequent_words`` limits the broadcast size, not
    the vocabulary size.
    """
    if not 0 <= max_frequent_words < WORD_MASK:
        raise ValueError(f"max_frequent_words must be under {WORD_MASK}")
    spark = documents.sparkSession
    texts = documents.select(frames.text())
    model_dir = Folder(spark, folder or create_scratch_folder(spark, "model"))
    _count_words(texts).write.parquet(model_dir.path("words"))

    histogram = _compute_count_histogram(spark, model_dir.root)
    is_frequent = np.cumsum(histogram[1]) <= max_frequent_words
    layout = {
        "shards": int(histogram[0] @ histogram[1]) // shard_tokens + 1,
        "min_count": MIN_COUNT,
        "frequent_count": int(histogram[0][~is_frequent].max(initial=MIN_COUNT - 1))
        + 1,
    }
    model = _open(spark, model_dir.root, histogram, **layout)
    if model.vocabulary.joined_words:
        _assign_joined_word_ids(spark, model).write.parquet(model_dir.path("ids"))
    model_dir.make("tries")
    _write_tries(texts, model)
    model_dir.write_text("layout.json", json.dumps(layout))
    release_shuffles(spark)
    return model


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    model_dir = Folder(spark, folder)
    layout = json.loads(model_dir.read_text("layout.json"))
    layout.setdefault("frequent_count", layout["min_count"])
    return _open(
        spark, model_dir.root, _compute_count_histogram(spark, model_dir.root), **layout
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row.

    ``score`` is the trigram model's score, and ``base_score`` is the exact unigram score with
    add-one smoothing. A null or empty text counts as a single end-of-text token. Results depend
    only on the row's text, even for duplicate rows and duplicate or null ids.
    """
    return materialize_and_clean_up(
        _compute_scores, frames.select_texts(documents), model
    )


def _compute_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    spark = texts.sparkSession
    blocks = materialize(id_blocks.build_blocks(texts, model.shared))
    extracts = materialize(
        id_blocks.build_extracts(blocks, _get_infrequent_word_codes(spark, model))
    )
    partial_scores = [
        _compute_unigram_terms(blocks, model),
        _compute_unigram_corrections(extracts, model),
    ]
    n_passes = min(blocks.count() // _WAVE_BLOCKS + 1, _MOST_WAVES)
    for pass_index in range(n_passes):
        release_shuffles(spark)
        in_pass = F.pmod(F.xxhash64("block"), F.lit(n_passes)) == pass_index
        partial_scores.append(
            materialize(
                _compute_ngram_terms(
                    blocks.filter(in_pass), extracts.filter(in_pass), model
                )
            )
        )
    scores = union_all(partial_scores).groupBy("key")
    return scores.agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        (F.sum("unigrams") + F.sum("share")).alias("base_score"),
        (F.sum("units") / _FIXED_POINT_SCALE + F.sum("within_rare")).alias("score"),
    ).drop("key")


def _count_words(texts: DataFrame) -> DataFrame:
    """Count occurrences of each word hash. A null word represents the end-of-text token."""

    def count_batch(batch: pa.Array):
        hashes, _ = smoothing.hash_words(batch)
        words, counts = np.unique(hashes.view(np.int64), return_counts=True)
        is_end = np.arange(len(words) + 1) == len(words)
        return pa.array(np.append(words, 0), mask=is_end), np.append(counts, len(batch))

    partial_counts = frames.map_slices(
        texts, count_batch, _WORD_COUNTS_SCHEMA, _SLICE_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _read_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_WORD_COUNTS_SCHEMA).parquet(f"{folder}/words")


def _compute_count_histogram(spark: SparkSession, folder: str) -> np.ndarray:
    """Return the distinct word counts in descending order and the number of words with each.

    This is safe to collect, since N tokens have fewer than sqrt(2 N) distinct counts.
    """
    rows = _read_word_counts(spark, folder).dropna().groupBy("n").count().toArrow()
    return np.stack(
        [column.to_numpy() for column in rows.sort_by([("n", "descending")]).columns]
    )


def _open(
    spark: SparkSession,
    folder: str,
    histogram: np.ndarray,
    shards: int,
    min_count: int,
    frequent_count: int,
) -> LanguageModel:
    should_broadcast = (F.col("n") >= frequent_count) | F.isnull("word")
    words = _read_word_counts(spark, folder).filter(should_broadcast).toArrow()
    frequent_words = words.drop_null().sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    hashes = frequent_words["word"].to_numpy().view(np.uint64)
    counts = frequent_words["n"].to_numpy()
    n_texts = int(words["n"].to_numpy().sum() - counts.sum())
    rare_histogram = histogram[:, histogram[0] < min_count]
    joined_histogram = histogram[
        :, (histogram[0] >= min_count) & (histogram[0] < frequent_count)
    ]
    vocabulary = Vocabulary(hashes, counts, n_texts, joined_histogram, rare_histogram)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    return LanguageModel(folder, shards, min_count, frequent_count, broadcast_vocab)


def _assign_joined_word_ids(spark: SparkSession, model: LanguageModel) -> DataFrame:
    is_joined = F.col("n").between(model.min_count, model.frequent_count - 1)
    words = (
        _read_word_counts(spark, model.folder)
        .dropna()
        .filter(is_joined)
        .withColumn("rarity", -F.col("n"))
    )
    first_id = len(model.vocabulary.counts)
    return number_rows(words, ["rarity", "word"], "id", first_id).select("word", "id")


def _read_joined_word_codes(spark: SparkSession, model: LanguageModel) -> DataFrame:
    return (
        spark.read.schema(_WORD_IDS_SCHEMA)
        .parquet(f"{model.folder}/ids")
        .toDF("word", "code")
    )


def _get_infrequent_word_codes(spark: SparkSession, model: LanguageModel) -> DataFrame:
    """Map each infrequent ``word`` to a ``code``: its id if joined, or its negated count if rare."""
    rare_words = _read_word_counts(spark, model.folder).filter(
        F.col("n") < model.min_count
    )
    codes = rare_words.select("word", (-F.col("n")).alias("code"))
    return (
        codes.union(_read_joined_word_codes(spark, model))
        if model.vocabulary.joined_words
        else codes
    )


def _shuffle_trigrams(
    blocks: DataFrame,
    extracts: DataFrame | None,
    model: LanguageModel,
    route: ShuffleRoute,
    build_entries: Callable[..., Entries],
) -> DataFrame:
    """Apply ``build_entries`` to all trigrams and their text keys, and send the result on ``route``.

    If the model has joined words, trigrams containing an infrequent word come from ``extracts``.
    """

    def select_entries(
        keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray, selection
    ) -> Entries:
        trigrams, offsets = model.vocabulary.trigrams(ids, offsets)
        return build_entries(
            trigrams[selection], np.repeat(keys, np.diff(offsets))[selection]
        )

    def build_block_entries(*columns: pa.Array) -> Entries:
        keys, ids, offsets = id_blocks.decode_block(*columns)
        selection = (
            ~smoothing.rare_trigram_mask(ids, offsets)
            if model.vocabulary.joined_words
            else slice(None)
        )
        return select_entries(keys, ids, offsets, selection)

    def build_extract_entries(*columns: pa.Array) -> Entries:
        keys, ids, offsets, codes = id_blocks.decode_extract(*columns)
        has_infrequent_word = smoothing.rare_trigram_mask(ids, offsets)
        ids = ids.astype(np.int64)
        ids[ids == RARE] = np.where(codes > 0, codes, RARE)
        return select_entries(keys, ids, offsets, has_infrequent_word)

    messages = route.send(
        blocks.select(*id_blocks.ID_COLUMNS), build_block_entries, id_blocks.SINGLY
    )
    if not model.vocabulary.joined_words:
        return messages
    return messages.union(route.send(extracts, build_extract_entries, id_blocks.SINGLY))


def _write_tries(texts: DataFrame, model: LanguageModel) -> None:
    def count_trigrams(trigrams: np.ndarray, _: np.ndarray) -> Entries:
        return np.unique(trigrams, return_counts=True)

    def write_shard(shard: int, trigrams: np.ndarray, counts: np.ndarray):
        write_trie(
            model.trie_file(shard), trigrams, model.vocabulary.smooth(trigrams, counts)
        )
        return [[shard]]

    spark = texts.sparkSession
    route = _build_count_route(model)
    blocks = materialize(
        id_blocks.build_blocks(texts.withColumn("doc_id", F.lit(0)), model.shared)
    )
    extracts = None
    if model.vocabulary.joined_words:
        extracts = id_blocks.build_extracts(
            blocks, _read_joined_word_codes(spark, model)
        )
    release_shuffles(spark)
    empty_payload = map(F.lit, route.wrap(*route.merge([])))
    shard_placeholders = spark.range(model.shards).select("id", *empty_payload)
    messages = _shuffle_trigrams(blocks, extracts, model, route, count_trigrams).union(
        shard_placeholders
    )
    route.deliver(messages, write_shard, "shard bigint").write.format("noop").mode(
        "overwrite"
    ).save()
    release(blocks)


def _compute_unigram_terms(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute token counts and unigram terms per text, using the rare class for infrequent words."""

    def score_block(doc_ids: pa.Array, *columns: pa.Array):
        keys, ids, offsets = id_blocks.decode_block(*columns)
        log_probs = np.log10(
            model.vocabulary.unigram(np.insert(ids, offsets[1:], BORDER))
        )
        return (
            keys,
            doc_ids.flatten(),
            np.diff(offsets) + 1,
            arrays.segment_sums(ids != RARE, offsets)
            + (model.vocabulary.counts[BORDER] > 0),
            np.add.reduceat(log_probs, offsets[:-1] + np.arange(len(keys))),
        )

    schema = (
        "key bigint, doc_id bigint, n_tokens bigint, n_known bigint, unigrams double"
    )
    texts = blocks.select("doc_ids", *id_blocks.ID_COLUMNS)
    return frames.map_slices(texts, score_block, schema, id_blocks.SINGLY)


def _compute_unigram_corrections(
    extracts: DataFrame, model: LanguageModel
) -> DataFrame:
    """Count the known infrequent words and sum the log-probability corrections for each text.

    ``share`` converts the rare class's unigram term into each word's own. The n-gram score needs
    this correction only for rare words (``within_rare``), since joined words use their own ids.
    """

    def compute_corrections(*columns: pa.Array):
        keys, ids, offsets, codes = id_blocks.decode_extract(*columns)
        counts = np.where(
            codes > 0, model.vocabulary.count(np.maximum(codes, 0)), -codes
        )
        corrections = np.log10(counts + 1) - math.log10(model.vocabulary.rare_mass)
        sum_by_text = partial(
            np.bincount, arrays.segment_ids(offsets)[ids == RARE], minlength=len(keys)
        )
        n_known = sum_by_text(counts > 0).astype(np.int64)
        return (
            keys,
            n_known,
            sum_by_text(corrections),
            sum_by_text(corrections * (counts < model.min_count)),
        )

    schema = "key bigint, n_known bigint, share double, within_rare double"
    return frames.map_slices(extracts, compute_corrections, schema, id_blocks.SINGLY)


def _compute_ngram_terms(
    blocks: DataFrame, extracts: DataFrame, model: LanguageModel
) -> DataFrame:
    """Compute the log10 probability of each key's word id sequence, as fixed-point ``units``."""
    request_route = _build_request_route(model)
    response_route = _build_response_route(
        int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def score_requests(shards: pa.Array, *columns: pa.Array) -> Entries:
        return parcels.sum_by_key(
            _compute_partial_scores(
                model,
                shards[start].as_py(),
                *request_route.open(*(c[start:end] for c in columns)),
            )
            for start, end in pairwise(arrays.run_offsets(shards.to_numpy()))
        )

    # Any task can read any shard, so requests for a hot shard can be split across tasks as usual.
    requests = parcels.repartition_by_destination(
        _shuffle_trigrams(
            blocks, extracts, model, request_route, lambda *entries: entries
        )
    )
    responses = response_route.send(requests, score_requests, parcels.SLICE_BYTES)
    return response_route.deliver(
        responses, lambda _, *sums: sums, "key bigint, units bigint"
    )


def _compute_partial_scores(
    model: LanguageModel, shard: int, trigrams: np.ndarray, text_keys: np.ndarray
) -> Entries:
    unique_trigrams, inverse = np.unique(trigrams, return_inverse=True)
    trie = Trie(model.trie_file(shard))
    batches = np.array_split(
        unique_trigrams, len(unique_trigrams) // _LOOKUP_BATCH_SIZE + 1
    )
    log_probs = np.concatenate(
        [model.vocabulary.look_up(trie, batch) for batch in batches]
    )
    scaled_scores = np.rint(log_probs * _FIXED_POINT_SCALE).astype(np.int64)[inverse]
    offsets = arrays.run_offsets(text_keys)
    return text_keys[offsets[:-1]], arrays.segment_sums(scaled_scores, offsets)


def _build_count_route(model: LanguageModel) -> ShuffleRoute:
    """Build the route that shuffles sorted trigrams and their counts to shards."""
    key_type = model.vocabulary.key_type
    id_type = model.vocabulary.id_type

    def serialize(trigrams: np.ndarray, counts: np.ndarray) -> list[bytes]:
        prev_word, word, first_word = unpack_ids(trigrams)
        columns = np.diff(prev_word, prepend=0), word, first_word, counts
        return [compress_byte_planes(column.astype(id_type)) for column in columns]

    def deserialize(*columns: bytes) -> Entries:
        deltas, word, first_word, counts = (
            unpack(column, id_type) for column in columns
        )
        return pack_ids(np.cumsum(deltas), word, first_word, key_type), counts

    column_names = "steps", "word", "earlier", "counts"
    merge = partial(parcels.sum_by_key, key_type=key_type)
    return ShuffleRoute(
        model.shards, model.shard_of, column_names, serialize, deserialize, merge
    )


def _build_request_route(model: LanguageModel) -> ShuffleRoute:
    """Build the route that shuffles trigram lookup requests and their text keys to shards."""
    key_type = model.vocabulary.key_type
    id_type = model.vocabulary.id_type

    def serialize(trigrams: np.ndarray, text_keys: np.ndarray) -> list[bytes]:
        offsets = arrays.run_offsets(text_keys)
        ids = np.stack(unpack_ids(trigrams), dtype=id_type)
        return [
            compress_byte_planes(np.diff(text_keys[offsets[:-1]], prepend=0)),
            compress_byte_planes(np.diff(offsets)),
            compress_byte_planes(ids),
        ]

    def deserialize(key_deltas: bytes, run_lengths: bytes, ids: bytes) -> Entries:
        trigrams = pack_ids(*unpack(ids, id_type).reshape(3, -1), key_type)
        return trigrams, np.repeat(np.cumsum(unpack(key_deltas)), unpack(run_lengths))

    column_names = "steps", "lengths", "ids"
    return ShuffleRoute(
        model.shards,
        model.shard_of,
        column_names,
        serialize,
        deserialize,
        parcels.concatenate,
    )


def _build_response_route(n_partitions: int) -> ShuffleRoute:
    """Build the route that shuffles sorted text keys and partial scores for aggregation."""

    def assign_partitions(keys: np.ndarray) -> np.ndarray:
        # Keep adjacent keys in the same partition, since small deltas compress best.
        return _hash_bucket(keys >> 8, n_partitions)

    def serialize(keys: np.ndarray, scaled_scores: np.ndarray) -> list[bytes]:
        return [
            compress_byte_planes(np.diff(keys, prepend=0)),
            compress_byte_planes(-scaled_scores),
        ]

    def deserialize(key_deltas: bytes, negated_scores: bytes) -> Entries:
        return np.cumsum(unpack(key_deltas)), -unpack(negated_scores)

    return ShuffleRoute(
        n_partitions,
        assign_partitions,
        ("steps", "costs"),
        serialize,
        deserialize,
        parcels.sum_by_key,
    )


def _hash_bucket(keys: np.ndarray, count: int) -> np.ndarray:
    return (arrays.mix64(keys.view(np.uint64)) >> 32) * count >> 32
