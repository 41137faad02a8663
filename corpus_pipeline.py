"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, redact, tokenize.

Each stage takes a SparkSession, the previous stage's output and the directory containing the other
tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastro.llm import bpe, decontamination, minhash, pii, quality
from lastro.llm.queries import load_byte_pair_codec, fit_quality_model, read_table
from lastro.runtime import materialize_and_clean_up, release


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled ones.

    If there are no labels, all rows are kept. Null text is scored as an empty string, and
    duplicate rows are kept or dropped together.
    """
    return quality.filter_by_quality(docs, fit_quality_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest id in each cluster.

    Rows with no words or a null id are always kept. Rows with the same id are reduced to one.
    """
    return minhash.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a copy of a benchmark item, regardless of its id.

    Rows with no words are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, preserving all rows and nulls."""
    redacted = pii.redact(docs, pii.train_tagger())
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a round-trip check. Null or empty text has no tokens."""
    return bpe.round_trip(docs, load_byte_pair_codec()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.col("text").cast("binary")).alias("round_trip"),
    )


PIPELINE_STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized, then its intermediate tables and input are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        stage_input = docs
        docs = materialize_and_clean_up(stage, spark, docs, sf_dir)
        release(stage_input)
    return docs
