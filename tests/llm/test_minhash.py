from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from lastro.llm import arrays, frames, grouping, minhash
from lastro.llm.queries import read_table, text_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    mutate_text,
    reference_connected_components,
    prose,
    table,
    split_words,
)


def brute_force_duplicates(texts: dict[int, str | None], n: int) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        shingles[doc_id] = {
            " ".join(words[k : k + n])
            for k in range(max(len(words) - n + 1, bool(words)))
        }

    def is_similar(a: set, b: set) -> bool:
        min_size, max_size = sorted([len(a), len(b)])
        return 0 < 4 * max_size <= 5 * min_size and 5 * len(a & b) >= 4 * len(a | b)

    roots = reference_connected_components(
        shingles,
        (p for p in combinations(shingles, 2) if is_similar(*map(shingles.get, p))),
    )
    return {n: (n, len(shingles[n]), roots[n], roots[n] == n) for n in shingles}


def full_shuffles(elements: np.ndarray) -> list[int]:
    """Compute the reference SuperMinHash signature without early stopping."""
    signature = [2**64] * minhash.SLOTS
    for element in elements:
        perm = list(range(minhash.SLOTS))
        steps = np.arange(1, minhash.SLOTS + 1, dtype=np.uint64)
        for step, draw in enumerate(
            arrays.mix64(element + steps * arrays.GOLDEN_GAMMA).tolist()
        ):
            swap_index = step + ((draw & 0xFFFFFF) * (minhash.SLOTS - step) >> 24)
            perm[step], perm[swap_index] = perm[swap_index], perm[step]
            signature[perm[step]] = min(signature[perm[step]], step << 40 | draw >> 24)
    return signature


def test_early_stopping_preserves_signatures():
    sets = [
        np.random.default_rng(n).integers(0, 2**64, n, np.uint64)
        for n in (1, 2, 50, 3000)
    ]
    signatures = minhash.super_minhash(
        np.concatenate(sets), arrays.lengths_to_offsets([1, 2, 50, 3000, 0])
    )
    assert signatures[:4].tolist() == list(map(full_shuffles, sets))


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(0, 2**64, (500, 40), np.uint64)
    left, right = (
        minhash.super_minhash(part.ravel(), 30 * np.arange(501))
        for part in (
            unions[:, :30],
            unions[:, 10:],
        )
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / minhash.SLOTS


@pytest.mark.parametrize("shingle_words", [2, 5])
def test_components_match_brute_force(spark, monkeypatch, shingle_words):
    monkeypatch.setattr(grouping, "BLOCK_ROWS", 16)
    mutation_chain = [prose(1, 200)]
    for step in range(30):
        mutation_chain.append(mutate_text(mutation_chain[-1], 3, step))
    near_threshold = [mutate_text(prose(2, 200), 1 + n % 16, n) for n in range(150)]
    shared_passage = [
        f"{prose(3, 100)} {prose(n, 15 + n % 20)}" for n in range(100, 160)
    ]
    duplicates = [
        prose(4).upper().replace("É", "é").replace("Ü", "ü"),
        *[prose(4)] * 120,
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *mutation_chain,
        *near_threshold,
        *shared_passage,
        *duplicates,
    ]
    texts = {(n * 7919) % 1009 - 500: text for n, text in enumerate(texts)}
    result_df = minhash.near_duplicates(table(spark, texts.items()), shingle_words)
    assert collect_by_id(result_df) == brute_force_duplicates(texts, shingle_words)


def test_star_shaped_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    tile_dfs, map_groups = [], frames.map_groups
    monkeypatch.setattr(
        frames, "map_groups", lambda *a: tile_dfs.append(a[0]) or map_groups(*a)
    )
    texts = [mutate_text(prose(1, 200), 4 * (n != 1234), n) for n in range(3000)]
    result_df = minhash.near_duplicates(table(spark, enumerate(texts)))
    assert {row.component_id for row in result_df.collect()} == {0}
    bucket_row_count, cluster_row_count = (df.count() for df in tile_dfs)
    assert bucket_row_count < len(texts) and cluster_row_count == 0


def test_similarity_threshold_is_inclusive(spark):
    texts = {1: "a b c d", 2: "a b c d e", 3: "u v w", 4: "u v w x"}
    actual = collect_by_id(
        minhash.near_duplicates(table(spark, texts.items()), shingle_words=1)
    )
    assert {n: row.component_id for n, row in actual.items()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_sample_corpus_components_match_brute_force(spark, data):
    folder = str(data / "sf0.01")
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    assert collect_by_id(text_duplicates(spark, folder)) == brute_force_duplicates(
        texts, 2
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    expected = [
        (1, prose(1)),
        (3, prose(2)),
        (4, None),
        (5, ""),
        (None, prose(1)),
        (None, prose(1)),
    ]
    df = table(
        spark,
        [
            *expected,
            (1, prose(1)),
            (2, mutate_text(prose(1), 1)),
            (2, mutate_text(prose(1), 1)),
        ],
    )
    deduped_df = minhash.drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert sorted(
        ((r.doc_id, r.text) for r in deduped_df.collect()), key=str
    ) == sorted(expected, key=str)


def test_empty_input(spark):
    assert minhash.near_duplicates(table(spark, [])).collect() == []
