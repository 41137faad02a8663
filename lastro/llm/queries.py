"""Queries that run the corpus operators, each taking a Spark session and a folder of tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Tokenizer files are loaded from the
``tokenizers`` directory, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm import (
    arrays,
    bpe,
    decontamination,
    embeddings,
    frames,
    language_model,
    minhash,
    pii,
    quality,
    secrets,
    token_counts,
)
from lastro.llm.attention import GatedAttention
from lastro.operators.relational import join_null_safe

QUALITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
HELD_OUT_FOLD = 2

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def word_piece_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    pieces = token_counts.read_pieces(
        _get_tokenizer_path("piece_bpe_32k.model", tokenizers)
    )
    return token_counts.count_tokens(read_table(spark, folder, "documents"), pieces)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    documents = read_table(spark, folder, "documents")
    scored = quality.score_quality(documents, fit_quality_model(documents, folder))
    return scored.select("doc_id", _is_held_out(QUALITY_FOLDS), "score", "predicted")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of vectors linked by a cosine similarity of at least 0.9."""
    return embeddings.find_similar_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.9
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a verbatim or edited copy of a benchmark item."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.score_contamination(documents, benchmark)


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents linked by a word bigram Jaccard similarity of at least 0.8."""
    documents = read_table(spark, folder, "documents")
    return minhash.near_duplicates(documents, shingle_words=2, threshold=0.8)


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, folder, "documents"), load_byte_pair_codec(tokenizers)
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        frames.make_arrow_udf(_hash_id_lists, "string")(F.col("token_ids")).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in each document and return the regex match counts and all spans."""
    detections = pii.detect_pii(
        read_table(spark, folder, "documents"), pii.train_tagger()
    )
    kinds = pii.BASE_KINDS + pii.TAGGED_KINDS
    summary_cols = _summarise_spans(
        F.col("spans"), pii.BASE_KINDS, kinds, ("kind", "start")
    )
    return detections.select(
        "doc_id", *summary_cols, F.size("spans").cast("bigint").alias("n_spans")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on the training folds.

    Lowers the session's Arrow batch size to the model's batch size unless it is already set.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, language_model.BATCH_BYTES)
    documents = read_table(spark, folder, "documents")
    held_out = _is_held_out(LANGUAGE_MODEL_FOLDS)
    model = language_model.train_language_model(documents.filter(~held_out))
    train_tokens = F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    return language_model.score_texts(documents, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan documents for secrets, using ``doc_id`` as the repository and ``source`` as its owner."""
    documents = read_table(spark, folder, "documents")
    detections = secrets.find_secrets(documents, repository="doc_id", owner="source")
    span = F.struct("kind", "start", "end", "base", "verdict")
    spans_by_row = detections.groupBy("doc_id", "row_key").agg(
        F.collect_set(span).alias("found")
    )
    row_keys = documents.select(frames.doc_id(), frames.row_key())
    spans = F.coalesce("found", F.array())
    live_spans = F.filter(spans, lambda span: span.verdict == "live")
    example_spans = F.filter(spans, lambda span: span.verdict == "example")
    kinds = [detector.kind for detector in secrets.DETECTORS]
    sort_by = ("start", "kind")
    return join_null_safe(row_keys, spans_by_row, row_keys.columns).select(
        "doc_id",
        *_summarise_spans(spans, secrets.BASE_KINDS, kinds, sort_by),
        F.size(live_spans).cast("bigint").alias("n_live"),
        F.size(example_spans).cast("bigint").alias("n_example"),
        _format_spans(live_spans, kinds, sort_by).alias("live_spans"),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_quality_model(documents: DataFrame, folder: str) -> GatedAttention | None:
    """Train the quality classifier on ``documents``, excluding the held-out labels."""
    labels = read_table(documents.sparkSession, folder, "labels")
    return quality.train_quality_model(
        documents, labels.filter(~_is_held_out(QUALITY_FOLDS))
    )


def load_byte_pair_codec(tokenizers: str | None = None) -> bpe.BytePairCodec:
    return bpe.BytePairCodec(
        bpe.read_ranks(_get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizers))
    )


def _get_tokenizer_path(filename: str, tokenizers: str | None) -> Path:
    return Path(tokenizers or os.environ["TOKENIZER_DIR"], filename)


def _is_held_out(num_folds: int) -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")


def _hash_id_lists(id_lists: pa.Array) -> list[str]:
    ids, offsets = arrays.from_list_array(id_lists)
    ids = ids.astype("<u4")
    return [
        hashlib.sha256(ids[start:end]).hexdigest() for start, end in pairwise(offsets)
    ]


def _summarise_spans(
    spans: Column,
    base_kinds: Sequence[str],
    kinds: Sequence[str],
    sort_by: Sequence[str],
) -> list[Column]:
    """Return per-kind counts and a digest of the regex spans, and a formatted list of all spans."""
    base_spans = F.filter(spans, lambda span: span.base)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(_format_spans(base_spans, kinds, sort_by), 256).alias("base_sha256"),
        _format_spans(spans, kinds, sort_by).alias("spans"),
    ]


def _format_spans(
    spans: Column, kinds: Sequence[str], sort_by: Sequence[str]
) -> Column:
    """Format spans as comma-separated ``kind:start:end``, ordered by the ``sort_by`` fields."""

    def add_sort_keys(span: Column) -> Column:
        sort_keys = {
            "kind": F.array_position(F.lit(list(kinds)), span.kind),
            "start": span.start,
        }
        label = F.concat_ws(":", span.kind, span.start, span.end)
        return F.struct(
            *(sort_keys[name].alias(name) for name in sort_by), label.alias("label")
        )

    return F.array_join(F.sort_array(F.transform(spans, add_sort_keys))["label"], ",")
