from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lastro.llm import quality
from lastro.llm.attention import GatedAttention
from lastro.llm.queries import quality_scores, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose, table


def sample_text(number: int) -> str:
    """Generate prose, inserting a synthetic low-quality passage into every third text."""
    noise = (
        ""
        if number % 3
        else " ".join(f"{word}$$$" for word in prose(-number, 60).split())
    )
    return f"{prose(number, 40 + number % 300)} {noise} {prose(number + 5000, 300 - number % 280)}"


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_labels(
        spark, [(n, int(n % 3 > 0)) for n in range(150)] + [(None, 1), (0, None)]
    )
    return quality.train_quality_model(
        documents(spark, map(sample_text, range(150))), labels_df
    )


def test_gradients_match_finite_differences():
    features = np.random.default_rng(1).normal(size=(9, 4))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1.0, 0.0, 1.0])
    network = GatedAttention(features, offsets, labels)
    for weights in network.weights.values():
        weights += np.random.default_rng(2).normal(size=weights.shape)

    def loss() -> float:
        return -np.log(
            np.abs(1 - labels - network.forward(features, offsets).scores)
        ).mean()

    for name, gradient in network.gradients(features, offsets, labels).items():
        step = 1e-7 * np.random.default_rng(3).normal(size=gradient.shape)
        base_loss = loss()
        network.weights[name] += step
        assert loss() - base_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-13
        )
        network.weights[name] -= step


def test_rejects_unseen_documents_with_a_low_quality_passage(spark, model):
    unseen_df = table(spark, ((n, sample_text(n)) for n in range(1000, 1100)))
    predicted = {
        row.doc_id
        for row in quality.score_quality(unseen_df, model).collect()
        if row.predicted
    }
    assert predicted == {n for n in range(1000, 1100) if n % 3}
    result_df = quality.filter_by_quality(unseen_df, model)
    assert (
        result_df.columns == unseen_df.columns
        and collect_by_id(result_df).keys() == predicted
    )


def test_attention_locates_low_quality_passage_without_passage_labels(model):
    noise = " ".join(f"{word}$$$" for word in prose(1, 48).split())
    output = model.forward(
        *quality.extract_passage_features(pa.array([f"{prose(2, 48 * 9)} {noise}"]))
    )
    assert output.attention.argmax() == 9 and output.attention.sum() == pytest.approx(1)


def test_score_depends_only_on_row_text(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "x")]
    for row in quality.score_quality(table(spark, rows), model).collect():
        single_text = pa.array([dict(rows)[row.doc_id] or ""])
        assert row.score == pytest.approx(
            model.forward(*quality.extract_passage_features(single_text)).scores[0]
        )


def test_keeps_all_rows_without_training_labels(spark):
    df = documents(spark, EDGE_CASE_TEXTS)
    assert quality.train_quality_model(df, make_labels(spark, [(99, 0)])) is None
    assert quality.train_quality_model(table(spark, []), make_labels(spark, [])) is None
    assert quality.filter_by_quality(df, None).count() == len(EDGE_CASE_TEXTS)


def test_training_sample_respects_document_and_passage_limits(spark, monkeypatch):
    monkeypatch.setattr(
        quality, "GatedAttention", lambda features, offsets, labels: offsets
    )
    df = table(spark, [(n % 20, prose(n % 20, 96)) for n in range(40)])
    labels_df = make_labels(spark, [(n, 1) for n in range(20)])
    assert quality.train_quality_model(df, labels_df, max_documents=3).tolist() == [
        0,
        2,
        4,
        6,
    ]
    assert quality.train_quality_model(df, labels_df, max_passages=5).tolist() == [
        0,
        2,
        4,
    ]


def test_predicts_held_out_labels_without_leakage(spark, data, tmp_path):
    folder = str(data / "sf0.01")
    labels_df = read_table(spark, folder, "labels")
    scored = collect_by_id(quality_scores(spark, folder))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 4 == 2) for n, row in scored.items()
    )
    held_out = {
        r.doc_id: r.quality for r in labels_df.collect() if scored[r.doc_id].held_out
    }
    assert (
        np.mean([scored[n].predicted == label for n, label in held_out.items()]) >= 0.97
    )

    flipped = F.when(F.col("doc_id").isin(*held_out), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_table(spark, folder, "documents").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rescored = collect_by_id(quality_scores(spark, str(tmp_path)))
    assert all(
        rescored[n].score == pytest.approx(row.score) for n, row in scored.items()
    )
