"""All credentials in this module are fake test values."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from lastro.llm.queries import secret_scan
from lastro.llm.secrets import find_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, table

SCHEMA = "doc_id bigint, owner string, repository string, text string"


def key(seed: int) -> str:
    return "".join(
        Random(seed).choices("GHJKLMNPQRSTUVWZghjkmnpqrstuvwz23456789", k=24)
    )


def reference_matches(text: str) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    assign_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assign_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        (
            "hex",
            "[0-9a-f]+",
            0,
            32,
        ),
    )
    spans = [
        (k, *m.span())
        for k, p, g, n in rules
        for m in re.finditer(p, text)
        if len(m[g]) >= n
    ]
    return sorted(spans, key=lambda span: span[1])


def test_secret_scan_matches_reference_regexes(spark, tmp_path):
    fragments = [
        "Token",
        "API_key",
        "ſecret",
        "=",
        ": '",
        " ",
        "AKIA",
        "ABCDEF",
        "0123456789abcdef",
        "🙂",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(Random(n).choices(fragments, k=40)) for n in range(400)),
    ]
    docs_df = documents(spark, texts).withColumn("source", F.lit(None).cast("string"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(secret_scan(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        matches = reference_matches(text or "")
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)
        counts = (
            sum(match[0] == kind for match in matches)
            for kind in ("assign", "access", "hex")
        )
        assert actual[doc_id][1:6] == (
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )


def test_duplicate_doc_ids_keep_separate_spans(spark, tmp_path):
    spans = {
        f"token={key(1)}": "assign:0:30",
        f"my token={key(2)}": "assign:3:33",
        None: "",
    }
    rows = [(doc_id, text) for doc_id in (7, 7, None) for text in spans]
    docs_df = table(spark, rows).withColumn("source", F.lit("ann"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = secret_scan(spark, str(tmp_path)).select("doc_id", "spans").collect()
    assert Counter(actual) == Counter((doc_id, spans[text]) for doc_id, text in rows)


def test_owner_counts_distinguish_example_from_live_credentials(spark):
    locations_by_secret = {
        key(1): [("ann", f"repo{n}") for n in range(30)],
        key(2): [("ann", "docs"), ("bob", "docs"), (None, None)],
        key(3): [("ann", "app"), ("ann", "app"), ("bob", "fork")],
        key(4): [("ann" if n else "bob", f"repo{n}") for n in range(10)],
        "your_key_here": [("ann", "app")],
        "aaaabbbb": [("ann", "app")],
    }
    rows = [
        (n, *location, f"token={secret}")
        for n, secret in enumerate(locations_by_secret)
        for location in locations_by_secret[secret]
    ]
    findings = find_secrets(
        spark.createDataFrame(rows, SCHEMA), "repository", "owner"
    ).collect()
    assert len(findings) == len(rows)
    assert {
        (row.doc_id, row.n_repositories, row.n_owners, row.verdict) for row in findings
    } == {
        (0, 30, 1, "live"),
        (1, 3, 3, "example"),
        (2, 2, 2, "shared"),
        (3, 10, 2, "example"),
        (4, 1, 1, "weak"),
        (5, 1, 1, "weak"),
    }
    assert not any(secret in str(findings) for secret in locations_by_secret)


def test_extended_formats_are_reported_only_when_classified_live(spark):
    example_text = f"send Bearer {key(1)} or ghp_{key(2)}"
    pem = f"-----BEGIN TEST PRIVATE KEY-----\n{key(6)}\n-----END TEST PRIVATE KEY-----"
    live_text = f"ghp_{key(3)} db://app:{key(4)}@host Bearer {key(5)} {pem}"
    rows = [(n, f"owner{n}", "app", example_text) for n in range(3)] + [
        (None, "owner0", "app", live_text)
    ]
    findings = find_secrets(
        spark.createDataFrame(rows, SCHEMA), "repository", "owner"
    ).collect()
    assert sorted(row.kind for row in findings) == ["bearer", "pem", "url", "vendor"]
    assert {(row.doc_id, row.verdict, row.base) for row in findings} == {
        (None, "live", False)
    }


def test_empty_input(spark):
    assert find_secrets(table(spark, []), "doc_id", F.lit("ann")).collect() == []
