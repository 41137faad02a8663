"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "nul\x00inside \x1c\x85   odd　spaces",
    "ÄÖÜ İstanbul ǅ straße 東京 🙂🙂 é",
    "a" * 3000,
    "word " * 5000,
]
# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "id score kept root node group spans count row item key row_key chosen a.b".split()
)

_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiouéü"]
_LEXICON = ["".join(Random(k).choices(_SYLLABLES, k=1 + k % 4)) for k in range(5000)]
_ZIPF_WEIGHTS = [1 / (rank + 2) for rank in range(len(_LEXICON))]


def prose(seed: int, length: int = 120) -> str:
    return " ".join(Random(seed).choices(_LEXICON, _ZIPF_WEIGHTS, k=length))


def mutate_text(text: str, num_changes: int, seed: int = 0) -> str:
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").encode().lower().decode())


def table(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition document DataFrame with extra columns to expose name collisions."""
    ids, texts = list(zip(*rows, strict=True)) or ([], [])
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return df.select(
        *(F.lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES), "*"
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def collect_by_id(result: DataFrame, key: str = "doc_id") -> dict:
    rows = result.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
