"""Secret scanning that classifies each candidate by how widely it occurs in the corpus.

A key found under many unrelated owners comes from documentation or a template. A high-entropy key
found under a single owner, in any number of that owner's repositories, is probably live. Candidate
values are hashed in the scanning tasks, so the plaintext never leaves them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.llm import frames
from lastro.operators.relational import join_null_safe
from lastro.runtime import materialize


@dataclass(frozen=True)
class Detector:
    """A regex whose full match is the reported span and whose capture group, if any, is the secret.

    Matches of a ``base`` detector are always reported; others only if classified as live.
    """

    kind: str
    pattern: str
    base: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", base=True),
    Detector("hex", r"[0-9a-f]{32,}", base=True),
    # Published prefixes of GitHub, GitLab, Slack, Stripe and Google tokens.
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,}",
    ),
    Detector("bearer", r"\bBearer ([A-Za-z0-9+/_.=-]{16,})"),
    Detector("url", r"://[^\s:/@]+:([^\s/@]+)@"),
    Detector(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END [A-Z ]+-----",
    ),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)

_MIN_LENGTH = 8
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|placeholder|change_?me|your[_-]|dummy|x{5}", re.I
)
_CANDIDATES_SCHEMA = """doc_id bigint, row_key bigint, repository string, owner string, kind string,
    start bigint, end bigint, base boolean, secret_sha256 string, entropy double,
    placeholder boolean"""


def find_secrets(
    documents: DataFrame,
    repository: str | Column,
    owner: str | Column,
    example_owners: int = 3,
    example_repositories: int = 10,
    min_entropy: float = 3.0,
) -> DataFrame:
    """Return one row per detected secret, with owner and repository counts and a ``verdict``.

    A value is an ``example`` if it has at least ``example_owners`` owners, or has multiple owners
    and occurs in at least ``example_repositories`` repositories. Otherwise it is ``weak`` if it
    looks like a placeholder or has under ``min_entropy`` bits per character, ``live`` if it has one
    owner, and ``shared`` if it has several. ``start`` and ``end`` are code point offsets, with
    ``end`` exclusive.

    Null counts as a distinct owner, or as a distinct repository of an owner. Null and empty texts
    produce no findings. Duplicate rows produce duplicate findings but do not increase
    ``n_repositories`` or ``n_owners``. When document ids are duplicated or null, ``row_key``
    identifies the source text of a finding.
    """
    repository, owner = (
        F.col(c) if isinstance(c, str) else c for c in (repository, owner)
    )
    source_cols = repository.cast("string").alias("repository"), owner.cast(
        "string"
    ).alias("owner")
    rows = documents.select(
        frames.text(), frames.doc_id(), frames.row_key(), *source_cols
    )
    candidates = materialize(frames.map_slices(rows, _scan_texts, _CANDIDATES_SCHEMA))

    # Aggregate by progressively coarser keys to avoid skew: no task gets all rows of a hot value.
    occurrences = candidates.select("secret_sha256", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("secret_sha256", "owner").count()
    counts = by_owner.groupBy("secret_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )

    n_owners = F.col("n_owners")
    n_repos = F.col("n_repositories")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repos >= example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("placeholder") | (F.col("entropy") < min_entropy), "weak")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    classified = join_null_safe(
        candidates, counts, ["secret_sha256"], "inner"
    ).withColumn("verdict", verdict)
    return classified.filter(F.col("base") | (F.col("verdict") == "live")).drop(
        "placeholder"
    )


def _scan_texts(texts: pa.Array, *carried: pa.Array) -> list:
    # Prefilter in one finite-automaton pass, so spans are only extracted from texts that match.
    has_match = pc.match_substring_regex(texts, "|".join(d.pattern for d in DETECTORS))
    candidates = [
        (row_index, *candidate)
        for row_index in pc.indices_nonzero(has_match).to_pylist()
        for candidate in _find_candidates(texts[row_index].as_py())
    ]
    row_indices, *candidate_cols = (
        zip(*candidates, strict=True) if candidates else [()] * 8
    )
    row_indices = pa.array(row_indices, pa.int64())
    return [*(column.take(row_indices) for column in carried), *candidate_cols]


def _find_candidates(text: str) -> Iterator[tuple]:
    for detector in DETECTORS:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value = match[match.lastindex or 0]
            if len(value) >= _MIN_LENGTH:
                digest = hashlib.sha256(value.encode()).hexdigest()
                features = _entropy(value), bool(_PLACEHOLDER_PATTERN.search(value))
                yield detector.kind, *match.span(), detector.base, digest, *features


def _entropy(value: str) -> float:
    return sum(n * math.log2(len(value) / n) for n in Counter(value).values()) / len(
        value
    )
