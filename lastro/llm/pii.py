"""PII detection and redaction using regexes and a skip-chain conditional random field (CRF).

The regexes match email addresses, IP addresses, card numbers and international phone numbers. The
CRF uses those matches and cue words as features, and propagates them across repeated and similar
tokens in a text. This lets it also detect a bare surname three pages after "Dr. Okoye", the local
part of an email address used as a login, or a phone number repeated without its country code.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro.llm import frames
from lastro.llm.crf import ConditionalRandomField
from lastro.llm.mentions import FEATURE_COUNT, Span, find_mentions
from lastro.llm.surrogates import generate_synthetic_texts

TAGGED_KINDS = ("name", "handle", "number")

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, base: boolean>>"


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15


# (*SKIP) does not affect the matches. It avoids retrying a failed run from each of its characters.
_PATTERNS = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
BASE_KINDS = tuple(_PATTERNS)


def train_tagger(
    examples: Iterable[tuple[str, list[Span]]] | None = None,
) -> ConditionalRandomField:
    """Train the CRF on texts labelled with ``TAGGED_KINDS`` spans, or synthetic data by default."""
    texts, spans = zip(
        *(generate_synthetic_texts() if examples is None else examples), strict=True
    )
    texts = pa.array(texts, pa.string())
    mentions = find_mentions(texts, find_pattern_spans(texts))
    labels = np.zeros(len(mentions.starts), int)
    for label, kind in enumerate(TAGGED_KINDS, 1):
        labels[
            mentions.covering(
                [[s for s in text_spans if s[0] == kind] for text_spans in spans]
            )
        ] = label
    return ConditionalRandomField.fit(
        mentions.graph, labels, len(TAGGED_KINDS) + 1, FEATURE_COUNT
    )


def detect_pii(documents: DataFrame, tagger: ConditionalRandomField) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each row, without a shuffle.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``base``
    flag that marks regex matches. Matches of different regexes may overlap, but the tagger's spans
    never overlap another span. Null or empty texts have no spans, and duplicate rows get identical
    spans.
    """
    spans_udf = frames.make_arrow_udf(
        lambda texts: tag_texts(texts, tagger), _SPANS_TYPE, 2 * frames.SLICE_BYTES
    )
    return documents.select(frames.doc_id(), spans_udf(frames.text()).alias("spans"))


def redact(documents: DataFrame, tagger: ConditionalRandomField) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Null texts stay null.
    """

    def redact_batch(texts: pa.Array) -> list[str | None]:
        tagged = zip(texts, tag_texts(texts, tagger), strict=True)
        return [
            _redact_spans(text.as_py(), spans) if spans else None
            for text, spans in tagged
        ]

    redacted_text = frames.make_arrow_udf(
        redact_batch, "string", 2 * frames.SLICE_BYTES
    )(frames.text())
    return documents.withColumn("text", F.coalesce(redacted_text, "text"))


def find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """For each text, return the leftmost matches of each regex that pass its validator."""
    spans = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        text = texts[row].as_py()
        for kind, (pattern, is_valid) in _PATTERNS.items():
            spans[row] += [
                (kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return spans


def tag_texts(
    texts: pa.Array, tagger: ConditionalRandomField
) -> list[list[tuple[str, int, int, bool]]]:
    """For each text, return the regex spans followed by the spans that the tagger adds."""
    matches = find_pattern_spans(texts)
    mentions = find_mentions(texts, matches)
    labels = np.where(
        mentions.matched, 0, tagger.marginals(mentions.graph).argmax(axis=0)
    )

    chain_edges = mentions.graph.edges[0]
    is_continuation = np.zeros(len(labels) + 1, bool)
    is_continuation[chain_edges.second] = (
        labels[chain_edges.first] == labels[chain_edges.second]
    )
    first_tokens = np.flatnonzero((labels > 0) & ~is_continuation[:-1])
    last_tokens = np.flatnonzero((labels > 0) & ~is_continuation[1:])
    rows = (
        np.searchsorted(mentions.text_starts, mentions.starts[first_tokens], "right")
        - 1
    )
    bounds = (
        np.stack([mentions.starts[first_tokens], mentions.ends[last_tokens]])
        - mentions.text_starts[rows]
    )

    spans = [[(*span, True) for span in text_matches] for text_matches in matches]
    for row, label, (start, end) in zip(
        rows, labels[first_tokens], bounds.T.tolist(), strict=True
    ):
        spans[row].append((TAGGED_KINDS[label - 1], start, end, False))
    return spans


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
