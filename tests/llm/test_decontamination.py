from __future__ import annotations

from collections import Counter, defaultdict
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastro.llm.alignment import smith_waterman
from lastro.llm.decontamination import (
    score_contamination,
    decontaminate,
    find_benchmark_matches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    mutate_text,
    prose,
    table,
)


def local_alignment(item: list, text: list) -> int:
    scores = defaultdict(int)
    for i, a in enumerate(item):
        for j, b in enumerate(text):
            diagonal = scores[i - 1, j - 1] + (2 if a == b else -1)
            scores[i, j] = max(0, diagonal, scores[i - 1, j] - 1, scores[i, j - 1] - 1)
    return max(scores.values(), default=0)


def brute_force_contamination(
    texts: list[str], items: dict[int, str]
) -> dict[tuple[int, int], float]:
    matches = {}
    for (doc_id, text), (item_id, item) in product(enumerate(texts), items.items()):
        length = len(item.split())
        score = local_alignment(item.split(), text.split()) / 2
        if score >= min(max(length / 2, 8), length, 13):
            matches[doc_id, item_id] = score / length
    return matches


def make_benchmark_items(spark, rows):
    return table(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(*[st.lists(st.integers(0, 3), max_size=20)] * 2), min_size=1))
def test_smith_waterman_matches_reference(pairs):
    columns = (
        pa.array(column, pa.list_(pa.int64())) for column in zip(*pairs, strict=True)
    )
    assert smith_waterman(*columns).tolist() == [
        local_alignment(*pair) for pair in pairs
    ]


def test_seeded_search_matches_brute_force_alignment(spark):
    items = {n: prose(900 + n, 14 + 6 * n) for n in range(8)}
    texts = [prose(n, 80) for n in range(15)]
    for n, item in items.items():
        words = item.split()
        padded = " ".join(
            f"{word} also" if k % 4 == 3 else word for k, word in enumerate(words)
        )
        shortened = " ".join(word for k, word in enumerate(words) if k % 6 != 5)
        variants = (
            item,
            mutate_text(item, len(words) // 5, n),
            padded,
            shortened,
            " ".join(words[:5]),
        )
        texts += [
            f"{prose(100 + n, 7 * k)} {v} {prose(200 + n, 20)}"
            for k, v in enumerate(variants)
        ]

    expected = {}
    for n, item in items.items():
        length = len(item.split())
        for doc_id, text in enumerate(texts):
            score = local_alignment(item.split(), text.split()) / 2
            if score >= min(max(length / 2, 8), 13):
                expected[doc_id, n] = pytest.approx(score / length)
    actual = find_benchmark_matches(
        documents(spark, texts), make_benchmark_items(spark, items.items())
    ).collect()
    assert {(row.doc_id, row.item_id): row.score for row in actual} == expected
    assert len(expected) == 4 * len(items)


def test_detects_frequent_item_and_breaks_ties_by_highest_id(spark):
    item = prose(7, 30)
    obfuscated = "!! ".join(f"“{word.upper()}”" for word in item.split())
    contaminated = [
        obfuscated,
        f"{prose(1, 30_000)} {item}",
        *(f"{prose(n)} {item}" for n in range(50, 110)),
    ]
    items_df = make_benchmark_items(
        spark, [(1, item), (2, item), (2, item), (3, None), (4, ""), (5, "x")]
    )
    actual = collect_by_id(
        score_contamination(
            documents(spark, [*contaminated, *EDGE_CASE_TEXTS]), items_df
        )
    )
    expected = [(True, 2, 2, 1.0)] * len(contaminated) + [(False, 0, None, 0.0)] * len(
        EDGE_CASE_TEXTS
    )
    assert [actual[n][1:] for n in sorted(actual)] == expected


def test_shared_passage_matches_every_item_containing_it(spark):
    items = {n: f"{prose(1, 40)} {prose(500 + n, 6)}" for n in range(60)}
    texts = [*items.values(), f"{prose(1, 40)} an unseen ending"]
    actual = find_benchmark_matches(
        documents(spark, texts), make_benchmark_items(spark, items.items())
    ).collect()
    assert {row[:2] for row in actual if row.score == 1} == {(n, n) for n in items}
    assert len(actual) == len(texts) * len(items)
    assert {row[:2]: row.score for row in actual} == brute_force_contamination(
        texts, items
    )


def test_shared_prefix_is_scored_per_item(spark):
    prefix = prose(2, 10)
    suffix_lens = [6, 6, 8, *[20] * 17]
    items = {
        n: " ".join([prefix, *(f"w{n}x{k}" for k in range(m))])
        for n, m in enumerate(suffix_lens)
    }
    texts = [
        *[prefix] * 30,
        f"{prose(3, 70)} {prefix} {prose(4, 9)}",
        items[0],
        items[9],
        prose(5),
    ]
    expected = defaultdict(list)
    for (doc_id, item_id), score in brute_force_contamination(texts, items).items():
        expected[doc_id].append((score, item_id))
    actual = collect_by_id(
        score_contamination(
            documents(spark, texts), make_benchmark_items(spark, items.items())
        )
    )
    assert actual[0][1:] == (True, 3, 1, 10 / 16)
    for doc_id in range(len(texts)):
        row, matches = actual[doc_id], expected[doc_id]
        assert (row.contaminated, row.n_items) == (bool(matches), len(matches))
        assert (row.score, row.item_id) == max(matches, default=(0.0, None))


def test_drops_only_contaminated_rows_regardless_of_id(spark):
    item = "la " * 20
    clean_rows = [
        (1, prose(1)),
        (2, prose(2)),
        (2, prose(2)),
        (3, None),
        (None, prose(4)),
    ]
    df = table(spark, [*clean_rows, (1, item), (1, item), (None, item)])
    result_df = decontaminate(df, make_benchmark_items(spark, [(None, item)]))
    assert result_df.columns == df.columns
    assert Counter((row.doc_id, row.text) for row in result_df.collect()) == Counter(
        clean_rows
    )


def test_rows_with_duplicate_ids_are_scored_independently(spark):
    items = {n: prose(900 + n, 20) for n in range(40)}
    texts = [*(f"{prose(n, n)} {item}" for n, item in items.items()), prose(50)]
    df = table(spark, [(doc_id, text) for doc_id in (7, 7, None) for text in texts])
    actual = score_contamination(
        df, make_benchmark_items(spark, items.items())
    ).collect()
    expected = [*((True, 1, n, 1.0) for n in items), (False, 0, None, 0.0)]
    assert Counter(actual) == Counter(
        (n, *values) for n in (7, 7, None) for values in expected
    )


def test_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, ["a b c"]), make_benchmark_items(spark, [])
        ).count()
        == 1
    )
    assert (
        score_contamination(
            table(spark, []), make_benchmark_items(spark, [(1, "a b c")])
        ).collect()
        == []
    )
