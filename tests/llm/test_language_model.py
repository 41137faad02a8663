from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lastro.llm import language_model, parcels, smoothing
from lastro.llm.elias_fano import EliasFanoReader, pack_sorted
from lastro.llm.language_model import (
    load_language_model,
    score_texts,
    train_language_model,
)
from lastro.llm.ngram_trie import (
    NOT_FOUND,
    NARROW,
    WIDE,
    WORD_MASK,
    Trie,
    pack_ids,
    write_trie,
)
from lastro.llm.queries import language_model_scores, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    split_words,
)

END, RARE = " end", " rare"


class ReferenceModel:
    """Dictionary-based reference trigram model, without sharding or quantisation."""

    def __init__(self, texts, min_count: int = 2):
        self.words = Counter(
            word for text in texts for word in [*split_words(text), END]
        )
        self.total = self.words.total()
        self.frequent = {word for word, n in self.words.items() if n >= min_count} | {
            END
        }
        self.rare_mass = 1 + sum(
            n + 1 for w, n in self.words.items() if w not in self.frequent
        )
        self.counts = Counter(
            trigram[k:] for t in texts for trigram in self.trigrams(t) for k in range(3)
        )

    def trigrams(self, text):
        tokens = [
            END,
            END,
            *(w if w in self.frequent else RARE for w in split_words(text)),
            END,
        ]
        return list(zip(tokens, tokens[1:], tokens[2:], strict=False))

    def probability(self, u, v, w) -> float:
        c = self.counts
        p = (self.rare_mass if w == RARE else c[w,] + 1) / (
            self.total + len(self.words) + 1
        )
        weight = 8 * (1 + c[v,]) ** 0.75
        p = (c[v, w] + weight * p) / (c[v,] + weight)
        weight = 8 * (1 + c[u,] * c[v,] / self.total) ** 0.75
        return p if v == END else (c[u, v, w] + weight * p) / (c[u, v] + weight)

    def score(self, text) -> float:
        rare_probs = [
            (self.words[w] + 1) / self.rare_mass
            for w in split_words(text)
            if w not in self.frequent
        ]
        return sum(
            map(
                math.log10,
                [*rare_probs, *(self.probability(*g) for g in self.trigrams(text))],
            )
        )

    def base(self, text) -> tuple:
        counts = [self.words[word] for word in [*split_words(text), END]]
        score = sum(
            math.log10((n + 1) / (self.total + len(self.words) + 1)) for n in counts
        )
        return len(counts), sum(map(bool, counts)), pytest.approx(score, rel=1e-11)


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 50) | st.integers(0, 2**45), min_size=1)] * 2)
def test_elias_fano_indexing_and_search_match_sorted_array(values, extra_values):
    values, probes = np.sort(values), np.array([*values, *extra_values])
    reader = EliasFanoReader(pack_sorted(values))
    assert reader[np.arange(len(values))].tolist() == values.tolist()
    indices, is_match = reader.successor(probes)
    assert indices.tolist() == np.searchsorted(values, probes).tolist()
    assert is_match.tolist() == np.isin(probes, values).tolist()


def test_trie_is_compact_and_contains_only_stored_ngrams(tmp_path):
    rng = np.random.default_rng(0)
    keys, probes = (
        np.unique(pack_ids(*rng.integers(0, 60, (3, 50_000)))) for _ in range(2)
    )
    values = rng.uniform(-8, 0, len(keys))
    write_trie(f"file:{tmp_path}/trie", keys, {"value": values})
    assert (tmp_path / "trie").stat().st_size < 2 * len(keys)

    trie = Trie(f"file:{tmp_path}/trie")
    assert np.array_equal(trie.nodes(probes)[2] != NOT_FOUND, np.isin(probes, keys))
    assert trie.values("value", trie.nodes(keys)[2], 9.0) == pytest.approx(
        values, abs=8 / 255
    )


def test_trie_distinguishes_wide_ids(tmp_path):
    ids = np.random.default_rng(0).choice(
        [0, 1, 256, 2**21, 2**21 + 1, 2**32, 2**40], (2, 3, 200)
    )
    keys, probes = (np.unique(pack_ids(*batch, WIDE)) for batch in ids)
    write_trie(f"file:{tmp_path}/trie", keys, {})
    stored, queried = (sorted(set(zip(*batch, strict=True))) for batch in ids)
    expected = [
        stored.index(ngram) if ngram in stored else NOT_FOUND for ngram in queried
    ]
    assert Trie(f"file:{tmp_path}/trie").nodes(probes)[2].tolist() == expected


def test_probabilities_sum_to_one_for_each_context():
    ref = ReferenceModel([prose(n) for n in range(30)])
    for u, v, _ in [*ref.trigrams(prose(0, 10)), *ref.trigrams(prose(99, 10))]:
        assert sum(
            ref.probability(u, v, w) for w in {*ref.frequent, RARE}
        ) == pytest.approx(1)


@pytest.mark.parametrize("max_frequent_words", [20, 1_000_000])
def test_reloaded_sharded_model_matches_reference(spark, tmp_path, max_frequent_words):
    train_texts = [*EDGE_CASE_TEXTS, *map(prose, range(40)), prose(0)]
    texts = [*train_texts, *map(prose, range(100, 110)), "Never SEEN never seen"]
    train_language_model(
        documents(spark, train_texts), str(tmp_path), max_frequent_words, 300
    )
    model = load_language_model(spark, str(tmp_path))
    assert model.shards > 30 and len(model.vocabulary.counts) <= max_frequent_words + 2

    ref = ReferenceModel(train_texts, model.min_count)
    ids = [n * 0x9E3779B97F4A7C15 % 2**64 - 2**63 + 1 for n in range(len(texts))]
    scored = collect_by_id(
        score_texts(table(spark, zip(ids, texts, strict=True)), model)
    )
    for row, text in zip(map(scored.get, ids), texts, strict=True):
        assert (row.n_tokens, row.n_known, row.base_score) == ref.base(text)
        assert row.score == pytest.approx(
            ref.score(text), abs=0.02 + 0.002 * row.n_tokens
        )


@pytest.mark.parametrize(("greatest_id", "key_type"), [(WORD_MASK, NARROW), (50, WIDE)])
def test_keeps_ngrams_outside_broadcast_vocabulary(
    cutting, monkeypatch, greatest_id, key_type
):
    monkeypatch.setattr(smoothing, "WORD_MASK", greatest_id)
    terms = "ion flux coil gap"
    reordered = "gap coil flux ion"
    train_texts = [terms, terms, None, *map(prose, range(20))]
    texts = [reordered, *train_texts, prose(99)]
    model = train_language_model(documents(cutting, train_texts), None, 5, 300)
    scored = collect_by_id(score_texts(documents(cutting, texts), model))
    ref = ReferenceModel(train_texts)
    assert scored[1].score > scored[0].score + 3
    for n, row in scored.items():
        assert (row.n_tokens, row.n_known, row.base_score) == ref.base(texts[n])
        assert row.score == pytest.approx(
            ref.score(texts[n]), abs=0.02 + 0.002 * row.n_tokens
        )
    assert (len(scored), model.min_count, model.vocabulary.key_type) == (
        len(texts),
        2,
        key_type,
    )
    single_row = score_texts(documents(cutting, [terms]), model).first()
    assert single_row.score == pytest.approx(scored[1].score)


def test_multi_hop_shuffle_preserves_scores(spark, monkeypatch):
    df = documents(spark, [*EDGE_CASE_TEXTS, *map(prose, range(40))])

    def train_and_score() -> dict:
        scored = collect_by_id(
            score_texts(df, train_language_model(df, shard_tokens=300))
        )
        return {doc_id: row.score for doc_id, row in scored.items()}

    single_hop_scores = train_and_score()
    monkeypatch.setattr(parcels, "FAN_OUT", 5)
    assert train_and_score() == pytest.approx(single_hop_scores, rel=1e-12)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data):
    folder = str(data / "sf0.01")
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    held_out = {n for n in texts if zlib.crc32(b"%d" % n) % 7 == 2}
    ref = ReferenceModel([text for n, text in texts.items() if n not in held_out])
    scored = collect_by_id(language_model_scores(spark, folder))
    assert scored.keys() == texts.keys()
    for n, row in scored.items():
        assert (row.held_out, row.train_tokens) == (n in held_out, ref.total)
        assert (row.n_tokens, row.n_known, row.base_score) == ref.base(texts[n])
    assert np.mean([scored[n].score > scored[n].base_score for n in held_out]) > 0.9


def test_score_depends_only_on_row_text(spark):
    texts = [None, "", "never seen", *map(prose, range(6))]
    model = train_language_model(documents(spark, texts[3:]), shard_tokens=300)
    baseline = collect_by_id(score_texts(documents(spark, texts), model))
    cases = [(doc_id, n) for doc_id in (7, 7, 7, None, None) for n in baseline] + [
        (-(2**63), 4)
    ]
    scored_df = score_texts(
        table(spark, [(doc_id, texts[n]) for doc_id, n in cases]), model
    )

    def round_metrics(row) -> tuple:
        return tuple(round(value, 6) for value in row[1:])

    expected = Counter((doc_id, round_metrics(baseline[n])) for doc_id, n in cases)
    assert (
        Counter((row.doc_id, round_metrics(row)) for row in scored_df.collect())
        == expected
    )


def test_empty_training_set_and_empty_input(spark):
    empty_model = train_language_model(table(spark, []))
    scored_df = score_texts(
        table(spark, [(1, "a b"), (1, "a b"), (None, None)]), empty_model
    )
    assert Counter(scored_df.collect()) == {
        (1, 3, 0, 0.0, 0.0): 2,
        (None, 1, 0, 0.0, 0.0): 1,
    }
    assert score_texts(table(spark, []), empty_model).collect() == []


def test_batched_scoring_preserves_scores_and_cleans_up(
    spark, tmp_path, scratch, monkeypatch
):
    df = documents(spark, [*EDGE_CASE_TEXTS, *map(prose, range(20))])
    model = train_language_model(df, str(tmp_path / "model"), 20, 3000)
    initial_paths = set(scratch.iterdir())
    single_batch_scores = collect_by_id(score_texts(df, model))
    assert len(set(scratch.iterdir()) - initial_paths) == 1

    release_calls = []
    monkeypatch.setattr(language_model, "_WAVE_BLOCKS", 1)
    monkeypatch.setattr(language_model, "release_shuffles", release_calls.append)
    assert collect_by_id(score_texts(df, model)) == single_batch_scores
    assert len(release_calls) > 1 and len(set(scratch.iterdir()) - initial_paths) == 2


def test_responses_are_combined_map_side_before_shuffle(spark):
    route = language_model._build_response_route(1)
    df = spark.range(0, 50, 1, 1)
    (message,) = route.send(df, lambda _: (np.arange(3), np.arange(3)), 1).collect()
    assert [part.tolist() for part in route.unwrap(*message[1:])] == [
        [0, 1, 2],
        [0, 50, 100],
    ]


def test_compressing_ids_in_chunks_adds_negligible_overhead():
    ids = np.exp2(np.random.default_rng(0).uniform(1, 20, 1 << 18)).astype(np.int32)
    chunks = [parcels.compress_byte_planes(part) for part in np.split(ids, 16)]
    assert np.array_equal(
        np.concatenate([parcels.unpack(c, np.int32) for c in chunks]), ids
    )
    assert sum(map(len, chunks)) < 1.02 * len(parcels.compress_byte_planes(ids))
