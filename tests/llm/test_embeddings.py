from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lastro.llm.embeddings import find_candidate_pairs, quantise, find_similar_vectors
from tests.llm.corpus import collect_by_id, reference_connected_components


def make_embeddings(spark, rows, element_type="float"):
    rows = [(vec_id, vector, "other", "other") for vec_id, vector in rows]
    return spark.createDataFrame(
        rows,
        f"vec_id bigint, embedding array<{element_type}>, id string, vector string",
    )


def brute_force_duplicates(vectors: dict[int, list | None]) -> dict[int, tuple]:
    non_empty = {n: np.array(v, float) for n, v in vectors.items() if v}
    unit_vectors = {
        n: v / np.linalg.norm(v)
        for n, v in non_empty.items()
        if np.isfinite(v).all() and v.any()
    }
    pairs = combinations(unit_vectors.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if len(x) == len(y) and x @ y >= 0.9]
    degrees = Counter(n for edge in edges for n in edge)
    roots = reference_connected_components(vectors, edges)
    return {n: (n, degrees[n], roots[n], roots[n] == n) for n in vectors}


@pytest.mark.parametrize("length", [3, 64, 1100])
def test_candidates_include_all_similar_pairs_and_exclude_distant_pairs(length):
    rng = np.random.default_rng(length)
    centre = rng.normal(size=length)
    points = centre + rng.normal(size=(400, length)) * rng.random((400, 1))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    is_candidate = np.zeros((400, 400), bool)
    for rows, columns in find_candidate_pairs(quantise(points), quantise(points), 0.9):
        is_candidate[rows, columns] = True
    assert is_candidate[cosines >= 0.9].all() and not is_candidate[cosines < 0.87].any()


@pytest.mark.parametrize("block_rows", [40, 4096])
def test_degrees_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(6, 24))
    points = np.float32(
        centres[rng.integers(0, 6, 300)] + 0.38 * rng.normal(size=(300, 24))
    )
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [None] * 24,
        [np.nan] * 24,
        [np.inf] * 24,
        [1.0, 2.0],
        [2.0, 4.0],
    ]
    vectors = dict(
        enumerate([*edge_cases * 2, *points.tolist(), *[points[7].tolist()] * 150], -9)
    )
    result_df = find_similar_vectors(
        make_embeddings(spark, vectors.items()), block_rows=block_rows
    )
    assert collect_by_id(result_df, "vec_id") == brute_force_duplicates(vectors)


def test_threshold_check_uses_double_precision_at_any_magnitude(spark):
    def make_vector(cosine: float, sign: int, scale: float) -> list[float]:
        return [scale * cosine, scale * sign * (1 - cosine**2) ** 0.5]

    rows = [
        (1, [1.0, 0.0]),
        (2, make_vector(0.9 + 1e-12, 1, 1e300)),
        (3, make_vector(0.9 - 1e-12, -1, 1e-300)),
    ]
    rows += [rows[0], (1, None), (None, [1.0, 0.0])]
    actual = collect_by_id(
        find_similar_vectors(make_embeddings(spark, rows, "double")), "vec_id"
    )
    assert actual == {
        1: (1, 1, 1, True),
        2: (2, 1, 1, False),
        3: (3, 0, 3, True),
        None: (None, 0, None, True),
    }


def test_empty_input(spark):
    assert find_similar_vectors(make_embeddings(spark, [])).collect() == []
