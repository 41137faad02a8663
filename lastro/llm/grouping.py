"""Build connected components from candidate groups without materializing all pairs in a group."""

from __future__ import annotations

from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.llm import frames
from lastro.operators.components import connected_components
from lastro.operators.relational import join_null_safe
from lastro.runtime import materialize

LINKS_SCHEMA = "node bigint, other bigint"
LINKS_PER_TASK = 1_000_000
BLOCK_BYTES = 8 << 20
BLOCK_ROWS = 1024


class UnionFind:
    """Vectorized union-find. Keeps one link per node, to the smallest node in its component."""

    def __init__(self):
        self._links = [np.empty((2, 0), np.int64)]
        self._fresh = 0

    def add(self, nodes: np.ndarray, neighbors: np.ndarray) -> None:
        if len(nodes):
            self._links.append(np.stack([nodes, neighbors]))
            self._fresh += len(nodes)
        if self._fresh > LINKS_PER_TASK:
            self.links()

    def links(self) -> np.ndarray:
        """Return a two-row array of non-root nodes and their roots."""
        nodes, edges = np.unique(np.hstack(self._links), return_inverse=True)
        parents = np.arange(len(nodes))
        edges = edges.reshape(2, -1)
        while edges.size:
            np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            edges = parents[edges]
            edges = edges[:, edges[0] != edges[1]]
        links = np.stack([nodes, nodes[parents]])
        self._links, self._fresh = [links[:, links[0] != links[1]]], 0
        return self._links[0]


def find_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Each partition is reduced with union-find, then star contraction merges the resulting forests.
    """
    build_batch = frames.make_batch_builder(LINKS_SCHEMA)

    def reduce_partition(batches):
        forest = UnionFind()
        for batch in batches:
            forest.add(*(column.to_numpy() for column in batch.columns))
        yield build_batch(forest.links())

    links = materialize(links)
    coalesced_links = links.coalesce(links.count() // LINKS_PER_TASK + 1)
    return connected_components(
        coalesced_links.mapInArrow(reduce_partition, LINKS_SCHEMA)
    )


class SimilarityPredicate(Protocol):
    """A symmetric similarity predicate over items serialized as binary payloads."""

    def unpack(self, payloads: pa.Array) -> np.ndarray:
        """Deserialize payloads into an array with items along the first axis."""

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an element-wise mask of whether ``left[i]`` is similar to ``right[i]``."""

    def tile(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of whether ``left[i]`` is similar to ``right[j]``."""


def link_within_groups(
    members: DataFrame, payloads: DataFrame, predicate: SimilarityPredicate
) -> DataFrame:
    """Return a sparse set of links with the same connectivity as all similar pairs within groups.

    ``members`` has ``group``, ``id``, ``centrality`` and ``bytes``, the size of the id's ``payload``
    in ``payloads``. Each member is first compared with the group leader, its most central member.
    Members that match the leader are already connected and need not be compared with each other,
    so a group of near-duplicates takes linear time. Unmatched members are compared with all other
    members in size-bounded tiles, which are reduced to spanning forests.
    """
    leader = F.max_by("id", F.col("centrality") + F.hash("id") / 2**32)
    leaders = members.groupBy("group").agg(
        leader.alias("leader"), F.count("*").alias("size")
    )
    followers = join_null_safe(members, leaders, ["group"], "inner")
    followers = materialize(followers.filter(F.col("id") != F.col("leader")))
    leader_links = materialize(_match_leaders(followers, payloads, predicate))

    matched = leader_links.toDF("id", "leader").withColumn("matched", F.lit(True))
    flagged_followers = followers.filter(F.col("size") > 2).join(
        matched, ["id", "leader"], "left"
    )
    return leader_links.union(_match_in_tiles(flagged_followers, payloads, predicate))


def _match_leaders(
    followers: DataFrame, payloads: DataFrame, predicate: SimilarityPredicate
) -> DataFrame:
    def compare(
        ids: pa.Array,
        leaders: pa.Array,
        follower_payloads: pa.Array,
        leader_payloads: pa.Array,
    ):
        is_match = predicate.pairs(
            predicate.unpack(follower_payloads), predicate.unpack(leader_payloads)
        )
        return ids.filter(is_match), leaders.filter(is_match)

    candidates = followers.select("id", "leader").distinct().join(payloads, "id")
    candidates = candidates.join(payloads.toDF("leader", "theirs"), "leader")
    return frames.map_slices(
        candidates.select("id", "leader", "payload", "theirs"), compare, LINKS_SCHEMA
    )


def _match_in_tiles(
    followers: DataFrame, payloads: DataFrame, predicate: SimilarityPredicate
) -> DataFrame:
    is_unmatched = F.col("matched").isNull()
    weight = F.col("bytes") / BLOCK_BYTES + 1 / BLOCK_ROWS

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)))

    def compare(
        offsets: np.ndarray, ids: pa.Array, items: pa.Array, *side_masks: pa.Array
    ):
        ids = ids.to_numpy()
        items = predicate.unpack(items)
        forest = UnionFind()
        side_masks = [mask.to_numpy(zero_copy_only=False) for mask in side_masks]
        for start, end in pairwise(offsets):
            left, right = (
                start + np.flatnonzero(mask[start:end]) for mask in side_masks
            )
            if left.size and right.size:
                rows, columns = np.nonzero(predicate.tile(items[left], items[right]))
                forest.add(ids[left[rows]], ids[right[columns]])
        return forest.links()

    groups = followers.groupBy("group").agg(
        count_blocks(is_unmatched).alias("open"),
        count_blocks(~is_unmatched).alias("done"),
    )
    rows = join_null_safe(
        followers, groups.filter(F.col("open") > 0), ["group"], "inner"
    ).join(payloads, "id")

    # A group's first blocks hold its unmatched members; only these are compared with every block.
    n_unmatched_blocks = F.col("open")
    n_matched_blocks = F.col("done")
    id_hash = F.hash("id")
    block = F.when(is_unmatched, F.pmod(id_hash, n_unmatched_blocks)).otherwise(
        n_unmatched_blocks + F.pmod(id_hash, n_matched_blocks)
    )
    partners = F.sequence(
        F.lit(0),
        F.when(is_unmatched, n_unmatched_blocks + n_matched_blocks).otherwise(
            n_unmatched_blocks
        )
        - 1,
    )
    rows = rows.withColumn("block", block).withColumn("partner", F.explode(partners))
    block, partner = F.col("block"), F.col("partner")
    tile_key = F.xxhash64("group", F.least(block, partner), F.greatest(block, partner))
    tiles = rows.select(
        tile_key.alias("tile"), "id", "payload", block <= partner, block >= partner
    )
    return frames.map_groups(tiles, compare, LINKS_SCHEMA)
