from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lastro.llm.queries import load_byte_pair_codec
from lastro.runtime import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, mutate_text, prose, table

BENCHMARK_ITEM = prose(999, 30)


def write_tables(spark, folder, texts: dict, labels: dict) -> str:
    tables = {
        "documents": table(spark, texts.items()).withColumn(
            "n_chars", F.length("text")
        ),
        "labels": spark.createDataFrame(labels.items(), "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path, scratch):
    # The low-quality text and the email address are synthetic.
    clean = {n: prose(n) for n in range(60)}
    low_quality = {n: prose(n).replace(" ", "### ") for n in range(100, 130)}
    injected = {
        200: clean[1],
        201: mutate_text(clean[2], 1),
        202: f"{prose(202)} {mutate_text(BENCHMARK_ITEM, 3)}",
        203: f"{prose(203)} j.roe@mail.example",
    }
    labels = {n: int(n in clean) for n in [*clean, *low_quality] if n % 5}
    folder = write_tables(spark, tmp_path, clean | low_quality | injected, labels)

    tokens = collect_by_id(corpus_pipeline.run(spark, folder))
    assert len(list(scratch.iterdir())) == 1
    decoded = load_byte_pair_codec().decode(
        pa.array([row.token_ids for row in tokens.values()])
    )
    texts = dict(zip(tokens, decoded.cast(pa.string()).to_pylist(), strict=True))
    assert texts == clean | {203: f"{prose(203)} <EMAIL>"}
    assert all(row.round_trip for row in tokens.values())


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [
        ([], [0] * 5),
        ([*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "x")], [10, 9, 9, 9, 9]),
    ],
)
def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path, rows, sizes):
    folder = write_tables(spark, tmp_path, {}, {})
    df = table(spark, rows).withColumn("n_chars", F.lit(None).cast("bigint"))
    expected_dtypes = df.dtypes
    for (_, stage), expected_count in zip(
        corpus_pipeline.PIPELINE_STAGES, sizes, strict=True
    ):
        assert df.dtypes == expected_dtypes
        df = materialize(stage(spark, df, folder))
        assert df.count() == expected_count
