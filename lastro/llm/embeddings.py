"""Near-duplicate vector detection using tiled int8 dot products, with no false negatives.

A unit vector x is quantised to int8 codes and a scale, and e(x) is the norm of the residual.
By Cauchy-Schwarz, the dot product of two quantised vectors is within e(x) + e(y) + e(x) e(y) of the
cosine similarity. Each pair of blocks forms a tile, which yields candidates that may reach the
threshold. Only candidates are fetched in full, and only their pairs are verified in float64.

The result is exact, so the number of dot products is quadratic in the number of distinct vectors.
Output size is not: each tile emits link counts and a spanning forest instead of individual pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm import arrays, frames
from lastro.llm.grouping import UnionFind, find_components
from lastro.operators.relational import join_null_safe
from lastro.runtime import materialize

_CHUNK_ROWS = 256
_PAIR_BYTES = 4 << 20
# Allows for float32 rounding error in the scaled dot products, which stays under 1e-6.
_ROUNDING_TOLERANCE = 1e-5


def find_similar_vectors(
    vectors: DataFrame, threshold: float = 0.9, block_rows: int = 4096
) -> DataFrame:
    """Cluster by ``embedding`` and return ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if they are identical or their cosine similarity is at least ``threshold``.
    ``component_id`` is the minimum id in the connected component, and that vector is ``kept``.

    Vectors that are null, empty or all zero, contain null or non-finite values, or have a null id
    are never linked. Vectors of different dimensions are not linked to each other. Rows are
    deduplicated by id, keeping the maximum valid vector. Other columns are ignored.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(values, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.when(is_valid, values).alias("vector")
    )
    rows = materialize(rows.groupBy("vec_id").agg(F.max("vector").alias("vector")))
    aggregations = F.min("vec_id").alias("id"), F.count("*").alias("copies")
    distinct_vectors = materialize(rows.dropna().groupBy("vector").agg(*aggregations))

    candidates = _find_candidates(
        distinct_vectors, threshold, distinct_vectors.count() // block_rows + 1
    )
    matches = materialize(
        _verify_candidates(candidates.join(distinct_vectors, "id"), threshold)
    )
    degrees = matches.groupBy("id").agg(F.sum("links").alias("links"))
    roots = find_components(
        matches.filter(F.col("id") != F.col("root")).select("id", "root")
    )

    clusters = distinct_vectors.join(degrees, "id", "left").join(
        roots.toDF("id", "root"), "id", "left"
    )
    component_id = F.coalesce("root", "id", "vec_id")
    return join_null_safe(rows, clusters, ["vector"]).select(
        "vec_id",
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("links")).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def quantise(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize and quantise each row to a record of int8 ``codes``, ``scale`` and ``error``."""
    unit_vectors = _rescale_rows(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    records = np.empty(len(unit_vectors), _quantised_dtype(unit_vectors.shape[1]))
    records["scale"] = scales = np.abs(unit_vectors).max(axis=1) / 127
    records["codes"] = codes = np.rint(unit_vectors / scales[:, None])
    records["error"] = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return records


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the indices of all pairs whose cosine similarity may reach ``threshold``."""
    # Sums of int8 products are exact in floating point as long as they fit in the mantissa.
    dtype = np.float32 if left["codes"].shape[1] * 127**2 < 2**24 else np.float64
    right_codes = right["codes"].T.astype(dtype)
    right_scales = right["scale"].astype(dtype)
    for start in range(0, len(left), _CHUNK_ROWS):
        chunk = left[start : start + _CHUNK_ROWS]
        products = chunk["codes"].astype(dtype) @ right_codes
        products *= right_scales
        cutoffs = (threshold - _ROUNDING_TOLERANCE - chunk["error"]) / chunk["scale"]
        error_factors = (1 + chunk["error"]) / chunk["scale"]
        min_cutoffs = (cutoffs - error_factors * right["error"].max()).astype(dtype)
        rows, columns = np.divmod(
            np.flatnonzero(products >= min_cutoffs[:, None]), len(right)
        )
        is_candidate = (
            products[rows, columns]
            >= cutoffs[rows] - error_factors[rows] * right["error"][columns]
        )
        yield start + rows[is_candidate], columns[is_candidate]


def _find_candidates(
    distinct_vectors: DataFrame, threshold: float, block_count: int
) -> DataFrame:
    """Return each tile's candidate ids, with flags for membership in its left and right blocks."""

    def pack_blocks(
        offsets: np.ndarray, blocks: pa.Array, ids: pa.Array, vectors: pa.Array
    ):
        packed = []
        for start, end in pairwise(offsets):
            matrix = _to_matrix(vectors[start:end])
            payload = ids[start:end].to_numpy().tobytes(), quantise(matrix).tobytes()
            packed.append((blocks[start].as_py(), matrix.shape[1], *payload))
        return list(zip(*packed, strict=True))

    def compare_blocks(offsets: np.ndarray, *columns: pa.Array):
        tiles, is_diagonal, dims, ids, records = (
            column.to_pylist() for column in columns
        )
        candidates = [np.empty((4, 0), np.int64)]
        for first, last in zip(offsets[:-1], offsets[1:] - 1, strict=True):
            if first == last and not is_diagonal[first]:
                continue
            sides = [
                np.frombuffer(records[i], _quantised_dtype(dims[i]))
                for i in (first, last)
            ]
            masks = [np.zeros(len(side), bool) for side in sides]
            for left_rows, right_rows in find_candidate_pairs(*sides, threshold):
                not_self_pair = (left_rows != right_rows) | (first != last)
                masks[0][left_rows[not_self_pair]] = masks[1][
                    right_rows[not_self_pair]
                ] = True
            for i, mask in dict(zip((first, last), masks, strict=True)).items():
                candidate_ids = np.frombuffer(ids[i], np.int64)[mask]
                candidates.append(
                    np.broadcast_arrays(tiles[i], candidate_ids, i == first, i == last)
                )
        return np.hstack(candidates)

    block = F.pmod(F.xxhash64("id"), F.lit(block_count)).alias("block")
    key = (F.size("vector").cast("bigint") * block_count + block).alias("key")
    schema = "block bigint, length int, ids binary, records binary"
    keyed_vectors = distinct_vectors.select(key, block, "id", "vector")
    blocks = materialize(frames.map_groups(keyed_vectors, pack_blocks, schema))

    blocks = blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    tile = (F.col("length").cast("bigint") * block_count + low) * block_count + high
    tiles = blocks.select(
        tile.alias("key"), tile, low == high, "length", "ids", "records"
    )
    return frames.map_groups(
        tiles, compare_blocks, "tile bigint, id bigint, on_left bigint, on_right bigint"
    )


def _verify_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return the ids with verified matches in each tile, with their local ``links`` and ``root``."""

    def verify_tiles(offsets: np.ndarray, vectors: pa.Array, *columns: pa.Array):
        metadata = np.stack([column.to_numpy() for column in columns])
        tile_results = (
            _link_similar_vectors(
                _rescale_rows(_to_matrix(vectors[start:end])),
                *metadata[:, start:end],
                threshold,
            )
            for start, end in pairwise(offsets)
        )
        return np.hstack(list(tile_results))

    tile_rows = candidates.select(
        "tile", "vector", "id", "copies", "on_left", "on_right"
    )
    return frames.map_groups(
        tile_rows, verify_tiles, "id bigint, links bigint, root bigint"
    )


def _link_similar_vectors(
    vectors, ids, copy_counts, on_left, on_right, threshold: float
) -> np.ndarray:
    records = quantise(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_right)
    degrees = np.zeros(len(ids), np.int64)
    union_find = UnionFind()
    for rows, columns in find_candidate_pairs(records[left], records[right], threshold):
        pairs = np.stack([left[rows], right[columns]])
        # Deduplicate pairs, since comparing a block with itself yields each pair twice.
        pairs = pairs[:, (pairs[0] < pairs[1]) | (on_right[pairs[0]] == 0)]
        batch_count = pairs.size * vectors[0].nbytes // _PAIR_BYTES + 1
        for batch in np.array_split(pairs, batch_count, axis=1):
            similarities = np.einsum("ij,ij->i", *vectors[batch]) / norms[batch].prod(
                axis=0
            )
            a, b = batch[:, similarities >= threshold]
            np.add.at(degrees, a, copy_counts[b])
            np.add.at(degrees, b, copy_counts[a])
            union_find.add(a, b)
    roots, (children, parents) = ids.copy(), union_find.links()
    roots[children] = ids[parents]
    return np.stack([ids, degrees, roots])[:, degrees > 0]


def _quantised_dtype(dim: int) -> np.dtype:
    return np.dtype([("codes", "i1", (dim,)), ("scale", "<f8"), ("error", "<f8")])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return arrays.from_list_array(vectors)[0].reshape(len(vectors), -1)


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so squaring cannot overflow. Preserves cosine similarity."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
