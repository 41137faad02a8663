"""A multiple-instance quality classifier that treats each document as a bag of passages.

Labels are at the document level. Attention pooling learns which passages determine the label, so a
low-quality section is not averaged out by the surrounding text. The features describe a passage's
structure rather than its vocabulary, so one model works across several languages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.llm import arrays, frames
from lastro.llm.attention import GatedAttention
from lastro.llm.words import TokenizedTexts, byte_table
from lastro.runtime import materialize

PASSAGE_WORDS = 48
THRESHOLD = 0.7

# Byte-level character classes. Bytes that match none of them count as symbols.
_CHAR_CLASSES = (
    rb"[a-z]",
    rb"[\x80-\xff]",
    rb"[A-Z]",
    rb"[0-9]",
    rb"[.,;:'\"()-]",
    rb"[!?]",
    rb"[ \t]",
    rb"[\r\n]",
)
_CHAR_CLASS_BY_BYTE = np.uint8(
    np.select(
        [*map(byte_table, _CHAR_CLASSES)], range(len(_CHAR_CLASSES)), len(_CHAR_CLASSES)
    )
)
_IS_UPPERCASE_BYTE = byte_table(rb"[A-Z]")
_IS_LETTER_BYTE = byte_table(rb"[A-Za-z\x80-\xff]")


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the passage offsets of each text.

    Each text is split evenly into one or more passages of at most ``PASSAGE_WORDS`` words.
    """
    words = TokenizedTexts(texts)
    passage_counts = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    offsets = arrays.lengths_to_offsets(passage_counts)
    text_ids = arrays.segment_ids(offsets)
    relative_starts = (
        arrays.concat_ranges(0, passage_counts)
        * words.counts[text_ids]
        // passage_counts[text_ids]
    )
    word_offsets = np.append(
        words.offsets[text_ids] + relative_starts, len(words.starts)
    )
    byte_offsets = np.append(words.starts, 0)[word_offsets]
    byte_offsets[offsets] = words.text_offsets

    char_classes = _CHAR_CLASS_BY_BYTE[words.data]
    byte_counts = [
        np.add.reduceat(char_classes == class_id, byte_offsets[:-1], dtype=np.int32)
        for class_id in range(len(_CHAR_CLASSES) + 1)
    ]
    word_counts = np.diff(word_offsets)
    ratios = (
        np.stack(byte_counts) / np.diff(byte_offsets),
        np.stack(_count_word_features(words, word_offsets))
        / np.maximum(word_counts, 1),
    )
    return (
        np.vstack([*ratios, np.log1p(word_counts)]).T.astype(np.float32, order="C"),
        offsets,
    )


def _count_word_features(
    words: TokenizedTexts, offsets: np.ndarray
) -> list[np.ndarray]:
    """Count word-level features per passage.

    These are short, long and capitalised words, words that start or end with a non-letter, and
    repeated words and bigrams.
    """
    passage_ids = arrays.segment_ids(offsets)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    next_hashes = np.roll(hashes, -1)
    next_hashes[words.offsets[1:][words.counts > 0] - 1] = 0
    bigram_hashes = arrays.mix64(hashes) + next_hashes
    first_bytes = words.data[words.starts]
    last_bytes = words.data[words.ends - 1]
    masks = (
        lengths <= 3,
        lengths >= 15,
        _IS_UPPERCASE_BYTE[first_bytes],
        ~_IS_LETTER_BYTE[first_bytes],
        ~_IS_LETTER_BYTE[last_bytes],
    )
    return [
        *(arrays.segment_sums(mask, offsets) for mask in masks),
        _count_repeats(hashes, passage_ids, passage_ids, len(offsets) - 1),
        _count_repeats(
            bigram_hashes,
            arrays.segment_ids(words.offsets),
            passage_ids,
            len(offsets) - 1,
        ),
    ]


def _count_repeats(
    hashes: np.ndarray, scope_ids: np.ndarray, passage_ids: np.ndarray, count: int
):
    """Count the hashes in each passage that already occurred within the same scope."""
    keys = np.sort(
        arrays.mix64(hashes + scope_ids.view(np.uint64)) << 24
        | passage_ids.view(np.uint64)
    )
    repeated_keys = keys[1:][keys[1:] >> 24 == keys[:-1] >> 24]
    return np.bincount((repeated_keys & 0xFFFFFF).view(np.int64), minlength=count)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 1_000_000,
) -> GatedAttention | None:
    """Train the classifier on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Whole documents are sampled by id hash, up to ``max_documents`` documents or ``max_passages``
    passages. Duplicate rows count once, and conflicting labels are averaged. Return None if there
    are no labelled documents.
    """
    texts = frames.select_texts(documents)
    valid_labels = labels.select(frames.doc_id(), F.col("quality").cast("double"))
    valid_labels = valid_labels.filter(F.col("quality").isin(0, 1)).join(
        texts, "doc_id", "semi"
    )
    sampled_labels = valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    sampled_labels = (
        sampled_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )

    def extract_features(
        sample_keys: pa.Array, batch_labels: pa.Array, batch_texts: pa.Array
    ):
        features, offsets = extract_passage_features(batch_texts)
        packed = arrays.to_binary_array(features.ravel(), offsets * features.shape[1])
        return sample_keys, batch_labels, np.diff(offsets), packed

    sample = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        "draw", "label", "text"
    )
    schema = "draw bigint, label double, passages bigint, features binary"
    bags = frames.map_slices(sample, extract_features, schema).filter(
        F.col("passages") <= max_passages
    )
    largest_bag = F.max(F.struct("passages", "features", "label")).alias("bag")
    bags = materialize(bags.groupBy("draw").agg(largest_bag).select("draw", "bag.*"))

    bag_sizes = bags.select("draw", "passages").toArrow().sort_by("draw")
    num_selected = np.searchsorted(
        np.cumsum(bag_sizes["passages"].to_numpy()), max_passages, "right"
    )
    if not num_selected:
        return None
    train_bags = bags.filter(
        F.col("draw") <= bag_sizes["draw"][num_selected - 1].as_py()
    )
    train_bags = train_bags.toArrow().sort_by("draw")
    offsets = arrays.lengths_to_offsets(train_bags["passages"].to_numpy())
    features, _ = arrays.from_binary_array(
        train_bags["features"].combine_chunks(), np.float32
    )
    return GatedAttention(
        features.reshape(offsets[-1], -1), offsets, train_bags["label"].to_numpy()
    )


def score_quality(
    documents: DataFrame, model: GatedAttention | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold) per row.

    The score is computed from the full text and nothing else. A null or empty text is treated as
    one passage with no words. If ``model`` is None, every row scores 1.
    """
    scored = documents.select(frames.doc_id(), _score_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: GatedAttention | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` classifies as high quality, unchanged."""
    return documents.filter(_score_column(model) >= threshold)


def _score_column(model: GatedAttention | None) -> Column:
    if model is None:
        return F.lit(1.0)

    def score_batch(texts: pa.Array) -> np.ndarray:
        return model.forward(*extract_passage_features(texts)).scores

    return frames.make_arrow_udf(score_batch, "double")(frames.text())
