"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastro.llm import pii
from lastro.llm.crf import Edges, ConditionalRandomField, Graph
from lastro.llm.queries import personal_data, read_table
from lastro.llm.surrogates import generate_synthetic_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, prose, table


@pytest.fixture(scope="module")
def tagger():
    return pii.train_tagger()


def reference_matches(text: str) -> list[tuple[str, int, int]]:
    def digits(match: str) -> str:
        return re.sub(r"\D", "", match)

    def passes_luhn(number: str) -> bool:
        doubled = "".join(str(int(d) * (1 + k % 2)) for k, d in enumerate(number[::-1]))
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [
        (k, *m.span())
        for k, (p, is_valid) in rules.items()
        for m in re.finditer(p, text)
        if is_valid(m[0])
    ]


def added(text: str, tagger: ConditionalRandomField) -> list[tuple[str, str]]:
    spans = pii.tag_texts(pa.array(["Ünrelated 🙂 text", text]), tagger)[1]
    return [
        (kind, text[start:end]) for kind, start, end, is_base in spans if not is_base
    ]


TEXT_FRAGMENTS = [
    "a",
    "_",
    "@b.c",
    ".",
    "1",
    "0255",
    ".256",
    "1.2.3",
    " ",
    "-",
    "+1",
    "(",
    "🙂",
    "4111 1111 1111 1111",
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pii.find_pattern_spans(pa.array([text])) == [reference_matches(text)]


def test_belief_propagation_is_exact_on_trees_and_approximate_on_cycles():
    rng = np.random.default_rng(0)
    weights = {name: rng.normal(0, 0.6, (3, 3)) for name in ("chain", "skip")}
    crf = ConditionalRandomField({"features": rng.normal(size=(3, 5)), **weights})
    chain = Edges("chain", np.array([0, 1, 3]), np.array([1, 2, 4]))
    for skip_edges, tolerance in (([[0], [3]], 2e-3), ([[0, 2], [3, 4]], 2e-2)):
        graph = Graph(np.arange(5)[None], [chain, Edges("skip", *np.array(skip_edges))])
        exact = np.zeros((3, 5))
        for labels in map(np.array, product(range(3), repeat=5)):
            score = crf.weights["features"][labels, range(5)].sum()
            score += sum(
                weights[e.table][labels[e.first], labels[e.second]].sum()
                for e in graph.edges
            )
            exact[labels, range(5)] += np.exp(score)
        assert crf.marginals(graph) == pytest.approx(
            exact / exact.sum(axis=0), abs=tolerance
        )


def test_labels_propagate_to_distant_and_similar_mentions(tagger):
    body = f". {prose(1, 3000)}. Okoye left. We told OKOYE of t.vance and 5550142 in Lisbon."
    intro = "we met Dr. Amara Okoye, t.vance@mail.example and +1 (202) 555-0142"
    assert added(body, tagger) == []
    assert added(intro + body, tagger) == [
        ("name", "Amara Okoye"),
        ("name", "Okoye"),
        ("name", "OKOYE"),
        ("handle", "t.vance"),
        ("number", "5550142"),
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("write to jsmith@example.org today, login: jsmith", [("handle", "jsmith")]),
        ("write to jsmith@example.org today, as jsmith knows", [("handle", "jsmith")]),
        ("login: jsmith, and then jsmith left", [("handle", "jsmith")] * 2),
        (
            "we met Dr. Okoye and later okoye left",
            [("name", "Okoye"), ("name", "okoye")],
        ),
        (
            "the user interface is slow, so call me. The user, however, says the login is broken",
            [],
        ),
        ("user: hello there\nassistant: hello", []),  # Synthetic chat turn.
        (
            "ask help@example.org for help, as help is free and help is near, so get help",
            [],
        ),
    ],
)
def test_plain_words_are_tagged_only_with_context_cue_or_pattern_match(
    tagger, text, expected
):
    assert added(text, tagger) == expected


def test_single_cue_tags_all_mentions_but_not_adjacent_words(tagger):
    text = (
        "The Okoye report is on the desk. Okoye wrote it. " * 300
        + "It thanks Ms. Okoye."
    )
    assert added(text, tagger) == [("name", "Okoye")] * 601


def test_crf_detects_card_number_adjacent_to_ip_address(tagger):
    assert added("4111111111111111 10.0.0.1", tagger) == [
        ("number", "4111111111111111")
    ]
    assert added("A j.roe@mail.example A", tagger) == []


def test_skip_edges_improve_tagging_of_unseen_mentions(tagger):
    texts, gold_spans = zip(*generate_synthetic_texts(200, seed=1), strict=True)

    def to_positions(spans) -> set:
        return {
            (n, pos)
            for n, row in enumerate(spans)
            for s in row
            for pos in range(s[1], s[2])
        }

    expected = to_positions(gold_spans)
    actual = to_positions(pii.tag_texts(pa.array(texts), tagger))
    assert len(actual & expected) > 0.96 * max(len(actual), len(expected))
    chain_only = ConditionalRandomField(tagger.weights | {"skip": np.zeros((4, 4))})
    assert len(
        to_positions(pii.tag_texts(pa.array(texts), chain_only)) ^ expected
    ) > 2 * len(actual ^ expected)


def test_redaction_changes_only_pii_spans(spark, tagger):
    long_runs = "a" * 200_000 + " 1" * 100_000 + " @ " + "9" * 100_000
    pii_text = (
        "é j.roe@mail.example, 10.0.0.1@a.b; j.roe paid with 4111-1111-1111-1111."
    )
    df = table(
        spark,
        [*enumerate([*EDGE_CASE_TEXTS, long_runs]), (None, pii_text), (None, pii_text)],
    )
    redacted_df = pii.redact(df, tagger)
    assert redacted_df.columns == df.columns
    expected = [
        *EDGE_CASE_TEXTS,
        long_runs,
        *["é <EMAIL>, <EMAIL>; <HANDLE> paid with <CARD>."] * 2,
    ]
    assert sorted((row.text for row in redacted_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert pii.detect_pii(table(spark, []), tagger).collect() == []


@pytest.mark.parametrize("text", ["", "plain words only", "A", "1"])
def test_texts_without_candidate_tokens_have_no_spans(tagger, text):
    assert pii.tag_texts(pa.array([text]), tagger) == [[]]


def test_personal_data_query_matches_reference(spark, data):
    folder = str(data / "sf0.01")
    actual = collect_by_id(personal_data(spark, folder))
    for doc_id, text in (
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    ):
        matches = reference_matches(text)
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)
        counts = (sum(match[0] == kind for match in matches) for kind in pii.BASE_KINDS)
        assert actual[doc_id][1:7] == (
            *counts,
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
