from __future__ import annotations

import hashlib
import struct
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lastro.llm import bpe
from lastro.llm.queries import bpe_round_trip, load_byte_pair_codec
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    tokenizer_file,
)


@pytest.fixture(scope="module")
def codec():
    return load_byte_pair_codec()


@pytest.fixture(scope="module")
def library():
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding(
        "t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab 'stl1.\n\t\x1c "), min_size=1))
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_across_piece_lengths(codec, library):
    lengths = (4, 5, 16, 17, 512, 1024, 1025, 20_000)
    texts = [
        "".join(Random(n).choices(letters, k=n))
        for n in lengths
        for letters in ("a", "eth", "=-")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(map(library, texts))


def test_pretokenization_matches_tiktoken_across_code_points(codec, library):
    code_points = [cp for cp in range(0x34000) if not 0xD800 <= cp <= 0xDFFF]
    texts = [f"{chr(cp)}'s\n\n{chr(cp)}" for cp in code_points]
    encoded = zip(
        code_points,
        codec.encode(pa.array(texts)).to_pylist(),
        map(library, texts),
        strict=True,
    )
    assert [hex(cp) for cp, actual, expected in encoded if actual != expected] == []


def test_round_trip_query_returns_token_and_byte_digests(spark, tmp_path, library):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", *map(prose, range(10))]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(bpe_round_trip(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        ids = library(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        assert actual[doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(p).hexdigest() for p in payloads),
        )


def test_invalid_token_ids_decode_to_null(spark, codec):
    id_lists = [[64, 65], [], None, [64, None], [-1], [50256]]
    df = spark.createDataFrame(
        enumerate(id_lists), "doc_id bigint, token_ids array<int>"
    )
    decoded = collect_by_id(bpe.decode(df.coalesce(1), codec))
    assert [decoded[n].decoded for n in range(len(id_lists))] == [
        b"ab",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, codec):
    rows = bpe.encode(table(spark, [(1, "a"), (1, "a"), (None, "a")]), codec).collect()
    assert [row.token_ids for row in rows] == [[64]] * 3
    assert bpe.decode(bpe.encode(table(spark, []), codec), codec).collect() == []
