from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lastro.llm import arrays, frames, grouping, parcels
from lastro.llm.words import TokenizedTexts, hash_ngrams
from tests.llm.corpus import documents, reference_connected_components

relaxed_settings = settings(deadline=None, database=None)


@relaxed_settings
@given(st.lists(st.text("ab\x00é \n", max_size=40), min_size=1), st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    hashes, offsets = hash_ngrams(
        tokenized.hashes(), tokenized.offsets, n, keep_short=True
    )
    expected = []
    for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
        words = text.encode().split()
        ngrams = [
            tuple(words[k : k + n]) for k in range(max(len(words) - n + 1, bool(words)))
        ]
        assert len(ngrams) == end - start
        expected += ngrams
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


@relaxed_settings
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_table_lookup_matches_dict(keys, extra_keys):
    expected = {key: index for index, key in enumerate(keys)}
    table = arrays.HashTable(
        np.array(list(expected), np.uint64), np.arange(len(keys)), -1
    )
    probes = [*keys, *extra_keys]
    assert table[np.array(probes, np.uint64)].tolist() == [
        expected.get(key, -1) for key in probes
    ]


@relaxed_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_byte_plane_compression_round_trips(values):
    assert (
        parcels.unpack(
            parcels.compress_byte_planes(np.array(values, np.int64))
        ).tolist()
        == values
    )


@relaxed_settings
@given(st.integers(1, 10**12) | st.sampled_from([8192, 8193, 8192**2, 8192**2 + 1]))
def test_each_hop_respects_fan_out_limit(num_destinations):
    spans = parcels.spans(num_destinations)
    assert spans[-1] == 1 and (len(spans) == 1) == (num_destinations <= parcels.FAN_OUT)
    assert all(
        a <= b * parcels.FAN_OUT for a, b in pairwise([num_destinations, *spans])
    )


def test_sum_by_key_is_unaffected_by_partial_aggregation(monkeypatch):
    monkeypatch.setattr(parcels, "_FOLD_AT", 3)
    keys, sums = parcels.sum_by_key(
        (np.array([k, 1, -5]), np.array([1, 2, 3])) for k in range(4)
    )
    assert dict(zip(keys, sums, strict=True)) == {-5: 12, 0: 1, 1: 9, 2: 1, 3: 1}


@relaxed_settings
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_union_find_uses_minimum_node_id_as_root(edges):
    forest = grouping.UnionFind()
    forest.add(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = reference_connected_components(range(-20, 21), edges)
    assert dict(forest.links().T.tolist()) == {
        n: root for n, root in expected.items() if n != root
    }


def test_find_components_merges_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(grouping, "LINKS_PER_TASK", 50)
    edges_df = spark.range(300).selectExpr("id + 2", "id").repartition(6)
    assert dict(grouping.find_components(edges_df).collect()) == {
        n: n % 2 for n in range(2, 302)
    }


def test_slice_batches_limits_size_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["x" * size for size in (10, 5000, 0, 400, 400, 400, 10)]}
    )
    chunks = list(frames.slice_batches([batch, batch.slice(0, 0)], 1000))
    assert pa.concat_batches(chunks) == batch
    assert all(sum(map(len, chunk["text"].to_pylist()[:-1])) < 1000 for chunk in chunks)


def test_map_groups_keeps_groups_intact_across_batches(spark):
    df = spark.range(60_000).select((F.col("id") % 7).alias("key"), "id")
    sizes_df = frames.map_groups(
        df, lambda offsets, _: [np.diff(offsets)], "size bigint"
    )
    assert sorted(row.size for row in sizes_df.collect()) == [8571] * 4 + [8572] * 3


def test_filter_by_ids_skips_broadcast_above_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_IDS", 1)
    df = documents(spark, "abcd")
    result_df = frames.filter_by_ids(df, spark.range(2), "anti")
    assert "broadcast" not in result_df._jdf.queryExecution().analyzed().toString()
    assert result_df.columns == df.columns and {
        r.text for r in result_df.collect()
    } == {"c", "d"}
