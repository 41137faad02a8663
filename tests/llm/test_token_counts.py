from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from lastro.llm.__main__ import main
from lastro.llm.token_counts import PieceAutomaton, count_tokens, read_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    tokenizer_file,
)


def count_greedy_tokens(word: str, pieces: set[str]) -> int:
    rest, count = f" {word}", 0
    while rest:
        length = next(
            (n for n in range(min(len(rest), 40), 0, -1) if rest[:n] in pieces), None
        )
        if length is None:
            return 0
        rest, count = rest[length:], count + 1
    return count


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.sets(st.from_regex(r" ?[abé]{0,4}", fullmatch=True), max_size=30),
    st.lists(st.text("abé", min_size=1, max_size=12)),
)
def test_automaton_counts_match_greedy_tokenization(pieces, words):
    automaton = PieceAutomaton(pieces)
    assert [automaton.count(w.encode()) for w in words] == [
        count_greedy_tokens(w, pieces) for w in words
    ]


def test_wordpiece_vocab_counts_match_tokenizers_library(tmp_path):
    vocab = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    (tmp_path / "vocab.txt").write_text("\n".join(vocab))
    automaton = PieceAutomaton(read_pieces(tmp_path / "vocab.txt"))
    reference = WordPiece(
        {piece: index for index, piece in enumerate(vocab)}, unk_token="[UNK]"
    )
    for word in ("abcdz", "abcdy", "abcd", "abcdx", "b", "a"):
        known_tokens = [token for token in reference.tokenize(word) if token.id]
        assert automaton.count(word.encode()) == len(known_tokens)


def test_counts_tokens_per_document(spark):
    pieces = set(read_pieces(tokenizer_file("piece_bpe_32k.model")))
    texts = [*EDGE_CASE_TEXTS, "\U00010300 unknown", *map(prose, range(20))]
    actual = collect_by_id(count_tokens(documents(spark, texts), pieces))
    for doc_id, text in enumerate(texts):
        counts = [
            count_greedy_tokens(word.decode(), pieces)
            for word in (text or "").encode().split()
        ]
        assert actual[doc_id][1:] == (
            len(counts),
            sum(counts) + counts.count(0),
            counts.count(0),
        )
    assert actual[len(EDGE_CASE_TEXTS)].n_unknown == 1


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = count_tokens(
        table(spark, [(1, "a a"), (1, "a a"), (None, "b")]), [" a"]
    ).collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, 2, 2, 0),
        (1, 2, 2, 0),
        (None, 1, 1, 1),
    ]
    assert count_tokens(table(spark, []), [" a"]).collect() == []


def test_cli_writes_token_counts(spark, data, tmp_path):
    main(["word_piece_counts", str(data / "sf0.001"), str(tmp_path / "counts")])
    assert (
        spark.read.parquet(str(tmp_path / "counts"))
        .filter("n_tokens >= n_words")
        .count()
        == 200
    )
