"""Build the CRF graph for PII tagging: candidate mention tokens and the edges between them.

A token is a candidate if it is capitalized or contains a digit or internal punctuation. A plain
word is a candidate if it follows a cue word or is equivalent to another candidate. Chain edges
connect adjacent non-plain candidates. Skip edges connect equivalent candidates within a text: the
same word ignoring case, an email address and its local part, or numbers with the same last seven
digits. They form a binary tree, so n mentions need n - 1 edges and are at most 2 log n hops apart.

All other tokens are always labeled as outside, as are connected components with neither a cue word
nor a pattern match, so they need no CRF variables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lastro.llm import arrays
from lastro.llm.crf import Edges, Graph
from lastro.llm.grouping import UnionFind
from lastro.llm.words import TokenizedTexts, byte_table

# Cue words that precede PII in English, German, French and Spanish, grouped by kind.
CUES = {
    "link": "is at number ist nummer est numéro es número".split(),
    "title": "mr mrs ms dr prof herr frau mme madame monsieur sra señor señora".split(),
    "name": "name named surname signed sincerely regards nachname nom nombre".split(),
    "handle": "user username login benutzer identifiant usuario".split(),
    "number": "tel phone call mobile fax card account ssn passport telefon carte teléfono".split(),
}
# A token's shape is determined by the first pattern it matches.
_SHAPE_PATTERNS = {
    "address": r"@",
    "short number": r"^[0-9]{1,3}$",
    "long number": r"^([0-9][.-]?){7,}$",
    "number": r"^[0-9.-]+$",
    "handle": r"[0-9_.]",
    "initial": r"^\p{Lu}$",
    "capitals": r"^\p{Lu}\P{Ll}*$",
    "word": r"",
}
_SHAPE_IDS = {name: shape_id for shape_id, name in enumerate(_SHAPE_PATTERNS)}
_PLAIN_SHAPE = len(_SHAPE_PATTERNS)
_NUM_SHAPES = len(_SHAPE_PATTERNS) + 1
_NO_CUE = 0
_LINK = 1
_HANDLE = list(CUES).index("handle") + 1
# Separator after the previous token: space, period, stronger sentence break, or other punctuation.
_NUM_GAP_KINDS = 4
_SPACE, _STOP, _BREAK, _SIGN = range(_NUM_GAP_KINDS)
_GAP_KIND_BY_BYTE = np.select(
    list(map(byte_table, (rb" ", rb"\.", rb"[!?\r\n]"))), range(_SIGN), _SIGN
)
_CORE = byte_table(rb"[A-Za-z0-9\x80-\xff]")
_JOINER = byte_table(rb"[._@+-]")
_IS_ASSIGNMENT_BYTE = byte_table(rb"[:=]")
# Cue words that also appear as speaker labels in dialogue.
_SPEAKER_LABELS = pa.array(["user", "benutzer", "usuario"])
# Ratio of plain to non-plain occurrences at which a word is considered common.
_COMMON_WORD_RATIO = 4

_CUE_WORDS = pa.array([word for words in CUES.values() for word in words])
_CUE_KIND_BY_WORD = np.append(
    arrays.segment_ids(arrays.lengths_to_offsets(list(map(len, CUES.values())))) + 1,
    _NO_CUE,
)
_NUM_CUE_KINDS = len(CUES) + 1
# Cardinality of each feature template before it is crossed with the token shape.
_TEMPLATE_SIZES = np.array(
    [
        _NUM_GAP_KINDS,
        _NUM_GAP_KINDS * _NUM_CUE_KINDS,
        _NUM_CUE_KINDS,
        2,
        _COMMON_WORD_RATIO + 1,
    ]
)
FEATURE_COUNT = _NUM_SHAPES * int(_TEMPLATE_SIZES.sum())

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Mentions:
    """Tokens modeled as CRF variables. Positions are code point offsets in the concatenated texts."""

    graph: Graph
    starts: np.ndarray
    ends: np.ndarray
    matched: np.ndarray
    text_starts: np.ndarray

    def covering(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return a mask of tokens that overlap any of the given per-text spans."""
        return _find_span_overlaps(self.starts, self.ends, spans, self.text_starts)


def find_mentions(texts: pa.Array, matches: Sequence[Sequence[Span]]) -> Mentions:
    """Build the mention graph for ``texts``, given the spans matched by fixed patterns in each."""
    words = TokenizedTexts(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", "'"),
        _token_byte_mask,
    )
    all_shapes, all_cues, all_group_ids, is_speaker = _classify_tokens(words)
    tokens = _find_candidate_tokens(all_shapes, all_cues, all_group_ids)
    shapes = all_shapes[tokens]
    group_ids = all_group_ids[tokens]

    text_indices = np.searchsorted(words.offsets, tokens, "right") - 1
    positions = tokens - words.offsets[text_indices]
    gap_starts = words.ends[tokens - 1]
    gaps = np.where(positions > 0, _GAP_KIND_BY_BYTE[words.data[gap_starts]], _BREAK)
    # Punctuation marks a plain word as a value in "login: jsmith", but not in "login, then" or
    # "user: hello".
    separators = words.data[gap_starts]
    is_assignment = _IS_ASSIGNMENT_BYTE[separators] & ~(
        is_speaker[tokens - 1] & (separators == ord(":"))
    )
    gaps[(shapes == _PLAIN_SHAPE) & (gaps == _SIGN) & ~is_assignment] = _SPACE
    cues, indirect_cues = (
        all_cues.take(tokens - n, mode="clip") * (positions >= n) for n in (1, 2)
    )
    indirect_cues *= (cues == _LINK) & ((gaps == _SPACE) | (gaps == _SIGN))

    continuations = np.flatnonzero(words.data & 0xC0 == 0x80)
    starts, ends, text_starts = (
        byte_offsets - np.searchsorted(continuations, byte_offsets)
        for byte_offsets in (
            words.starts[tokens],
            words.ends[tokens],
            words.text_offsets,
        )
    )
    matched = _find_span_overlaps(starts, ends, matches, text_starts)

    chain_edges = _build_chain_edges(
        tokens, shapes, gaps, words.starts[tokens] - gap_starts
    )
    edges = [chain_edges, *_build_skip_edges(group_ids, shapes)]
    is_reachable = _find_reachable_tokens(
        matched | (cues > _LINK) | (indirect_cues > _LINK), edges
    )

    # A word given as a login must not be treated as common just because it is repeated.
    login_group_ids = group_ids[
        (shapes == _PLAIN_SHAPE) & (cues == _HANDLE) & is_assignment
    ]
    plain_ratios = np.where(
        np.isin(group_ids, login_group_ids), 0, _compute_plain_ratio(group_ids, shapes)
    )
    values = np.stack(
        [gaps, _NUM_GAP_KINDS * cues + gaps, indirect_cues, matched, plain_ratios]
    )
    features = (
        arrays.lengths_to_offsets(_TEMPLATE_SIZES)[:-1, None] + values
    ) * _NUM_SHAPES + shapes
    graph = Graph(features, edges).part(is_reachable)
    return Mentions(
        graph,
        starts[is_reachable],
        ends[is_reachable],
        matched[is_reachable],
        text_starts,
    )


def _classify_tokens(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's shape, cue kind, per-text equivalence group id and speaker-label flag."""
    forms, form_indices = words.distinct()
    forms = forms.cast(pa.string())
    lower_forms = pc.utf8_lower(forms)
    shapes, keys = _classify_forms(forms, lower_forms)
    cues = _CUE_KIND_BY_WORD[
        pc.index_in(lower_forms, _CUE_WORDS).fill_null(-1).to_numpy()
    ]
    group_ids = arrays.segment_ids(words.offsets) * len(forms) + keys[form_indices]
    is_speaker = pc.is_in(lower_forms, _SPEAKER_LABELS).to_numpy(zero_copy_only=False)
    return shapes[form_indices], cues[form_indices], group_ids, is_speaker[form_indices]


def _find_candidate_tokens(
    shapes: np.ndarray, cues: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """Return indices of tokens that are non-plain or follow a cue word, plus their equivalents."""
    prev_cues = np.roll(cues, 1)
    follows_cue = (prev_cues > _LINK) | (
        (prev_cues == _LINK) & (np.roll(cues, 2) > _LINK)
    )
    return np.flatnonzero(
        np.isin(
            group_ids, group_ids[(shapes != _PLAIN_SHAPE) | follows_cue], kind="sort"
        )
    )


def _compute_plain_ratio(group_ids: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """Return the plain to non-plain ratio of each token's group, rounded up and capped."""
    _, inverse, group_sizes = np.unique(
        group_ids, return_inverse=True, return_counts=True
    )
    plain_counts = np.bincount(
        inverse[shapes == _PLAIN_SHAPE], minlength=len(group_sizes)
    )
    return np.minimum(
        -(-plain_counts // np.maximum(group_sizes - plain_counts, 1)),
        _COMMON_WORD_RATIO,
    )[inverse]


def _token_byte_mask(data: np.ndarray) -> np.ndarray:
    in_token = _CORE.take(data)
    in_token[1:-1] |= _JOINER.take(data[1:-1]) & in_token[:-2] & in_token[2:]
    return in_token


def _classify_forms(
    forms: pa.Array, lower_forms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct token's shape and an integer key shared by equivalent tokens."""
    is_non_plain = pc.match_substring_regex(forms, r"^\p{Lu}|[0-9_.@]")
    non_plain_forms = forms.filter(is_non_plain)
    keys = lower_forms.filter(is_non_plain)
    pattern_masks = [
        _matches_pattern(non_plain_forms, pattern)
        for pattern in _SHAPE_PATTERNS.values()
    ]
    non_plain_shapes = np.select(pattern_masks, range(len(pattern_masks)))
    shapes = np.full(len(forms), _PLAIN_SHAPE, np.int8)
    shapes[is_non_plain.to_numpy(zero_copy_only=False)] = non_plain_shapes

    last_digits = pc.utf8_slice_codeunits(
        pc.replace_substring_regex(keys, "[.-]", ""), -7
    )
    local_part = pc.replace_substring_regex(keys, "@.*", "")
    keys = pc.if_else(
        non_plain_shapes == _SHAPE_IDS["long number"], last_digits, local_part
    )
    return (
        shapes,
        pc.replace_with_mask(lower_forms, is_non_plain, keys)
        .dictionary_encode()
        .indices.to_numpy(),
    )


def _matches_pattern(forms: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(forms, pattern).to_numpy(zero_copy_only=False)


def _build_chain_edges(tokens, shapes, gaps, gap_widths) -> Edges:
    """Connect adjacent tokens that could be parts of one name or digit groups of one number."""
    is_numeric = (shapes >= _SHAPE_IDS["short number"]) & (
        shapes <= _SHAPE_IDS["number"]
    )
    is_capitalized = (shapes >= _SHAPE_IDS["initial"]) & (shapes != _PLAIN_SHAPE)
    follows_space = (gaps[1:] == _SPACE) & (gap_widths[1:] == 1)
    follows_initial = (gaps[1:] == _STOP) & (shapes[:-1] == _SHAPE_IDS["initial"])
    continues_number = (
        is_numeric[1:] & is_numeric[:-1] & ((gaps[1:] == _SPACE) | (gaps[1:] == _SIGN))
    )
    continues_name = (
        is_capitalized[1:] & is_capitalized[:-1] & (follows_space | follows_initial)
    )
    sources = np.flatnonzero(
        (np.diff(tokens) == 1)
        & (gap_widths[1:] <= 2)
        & (continues_name | continues_number)
    )
    return Edges("chain", sources, sources + 1)


def _build_skip_edges(group_ids: np.ndarray, shapes: np.ndarray) -> list[Edges]:
    eligible = np.flatnonzero(
        (shapes != _SHAPE_IDS["short number"]) & (shapes != _SHAPE_IDS["initial"])
    )
    # Sort plain tokens last so that "brown" is never on the path between "Mr. Brown" and "Brown".
    order = eligible[
        np.lexsort((shapes[eligible] == _PLAIN_SHAPE, group_ids[eligible]))
    ]
    ranks = arrays.concat_ranges(0, np.diff(arrays.run_offsets(group_ids[order])))
    children = (
        np.flatnonzero((ranks > 0) & (ranks % 2 == parity)) for parity in (1, 0)
    )
    return [
        Edges("skip", order[idx - ranks[idx] + (ranks[idx] - 1) // 2], order[idx])
        for idx in children
    ]


def _find_reachable_tokens(is_seed: np.ndarray, edges: list[Edges]) -> np.ndarray:
    """Return a mask of tokens in the same connected component as a seed token."""
    forest = UnionFind()
    roots = np.arange(len(is_seed))
    for edge_set in edges:
        forest.add(edge_set.first, edge_set.second)
    children, parents = forest.links()
    roots[children] = parents
    return np.isin(roots, roots[is_seed])


def _find_span_overlaps(
    starts, ends, spans: Sequence[Sequence[Span]], text_starts
) -> np.ndarray:
    overlaps = np.zeros(len(starts), bool)
    for text_start, text_spans in zip(text_starts, spans, strict=False):
        for _, start, end in text_spans:
            first_token = np.searchsorted(ends, text_start + start, "right")
            overlaps[first_token : np.searchsorted(starts, text_start + end)] = True
    return overlaps
