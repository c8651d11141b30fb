"""Detect and redact credentials using regex patterns and assignments to sensitive names."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillflow.llm.assignments import Assignment, Part, parse_assignments, resolve_part
from tillflow.llm.batches import add_columns, sanitize_utf8
from tillflow.operators.rows import temp_column_name

# Patterns that are always reported: (kind, regex whose last group captures the secret, minimum secret length).
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 18),
    ("hex", r"([0-9a-f]{16,})", 16),
)
KINDS = (*(kind for kind, _, _ in SECRET_PATTERNS), "literal")

# Weights for how strongly a word, or two adjacent words, in an assignment target indicate a secret.
SENSITIVE_WORDS = {
    **dict.fromkeys(
        (
            "password",
            "passwd",
            "passphrase",
            "secret",
            "apikey",
            "privatekey",
            "accesskey",
        ),
        1.0,
    ),
    **dict.fromkeys(
        (
            "signingkey",
            "encryptionkey",
            "masterkey",
            "accountkey",
            "licensekey",
            "authkey",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("token", "pwd", "credential", "credentials", "authorization", "bearer"), 0.9
    ),
    **dict.fromkeys(("pass", "pw", "auth", "salt", "dsn"), 0.7),
    "key": 0.55,
}
# Name suffixes that indicate metadata about a secret rather than its value, as in password_file.
METADATA_WORDS = frozenset(
    "count dir endpoint env expiry field file format header hint id label length message name path pattern policy "
    "prompt size timeout ttl type uri url".split()
)

_PLACEHOLDER = re.compile(
    r"(?i)(.)\1*|<.*>|\[.*\]|%\(?\w+\)?[s%]?|true|false|null|none|nil|undefined|required|optional|string"
    r"|password|secret|.*(?:example|change_?me|placeholder|redacted|your[_ -]|xxxx).*"
)
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_IDENTIFIER = re.compile(r"[a-z]+(?:[_.][a-z]+)+|[A-Z]+(?:_[A-Z]+)+")
_CHARACTER_CLASSES = (str.islower, str.isupper, str.isdigit)
# Text that fails this prefilter cannot contain a secret pattern or an assignment.
_PREFILTER_PATTERN = (
    r"""[:=]|</|\(\s*\w{0,2}["'`]|#define|ENV|setenv|AKIA|[0-9a-f]{16}"""
)
_FINDINGS_SCHEMA = "secrets array<struct<kind: string, start: int, end: int, target: string, score: double, match_start: int>>"


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    target: str | None
    score: float
    match_start: int


def scan_secrets(
    docs: DataFrame, *, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the findings in each full text, sorted by start and then in ``KINDS`` order.

    ``start`` and ``end`` are the code point offsets of the secret value. Every ``SECRET_PATTERNS`` match is
    reported. A ``literal`` finding is any other string assigned to ``target``, directly or through other
    constants, with a ``score`` of at least ``min_score``. The score is the name's sensitivity multiplied by
    the value's randomness. The full match runs from ``match_start`` to ``end``: it starts at the keyword for
    ``assign`` findings and at the secret for all other kinds.

    Null or empty text has no findings. Rows are scanned independently, so duplicate rows get identical results.
    An existing ``secrets`` column is replaced; other columns are preserved.
    """
    return add_columns(
        docs,
        lambda texts: [_scan_batch(texts, min_score)],
        [sanitize_utf8(text_col)],
        _FINDINGS_SCHEMA,
    )


def redact_secrets(
    docs: DataFrame,
    *,
    mask: str = "[REDACTED]",
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Replace each span reported by ``scan_secrets`` with ``mask``. All other data, including nulls, is unchanged."""

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        scanned = zip(texts, _scan_batch(texts, min_score))
        return [
            [
                _mask_findings(text.as_py(), findings, mask) if findings else None
                for text, findings in scanned
            ]
        ]

    redacted_col = temp_column_name()
    redacted = add_columns(
        docs, redact_batch, [sanitize_utf8(text_col)], f"{redacted_col} string"
    )
    return redacted.withColumn(text_col, coalesce(redacted_col, text_col)).drop(
        redacted_col
    )


def _scan_batch(texts: pa.Array, min_score: float) -> list[list[Finding]]:
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        _scan_text(text.as_py(), min_score) if matched else []
        for text, matched in zip(texts, prefilter_mask)
    ]


def _scan_text(text: str, min_score: float) -> list[Finding]:
    pattern_findings = list(_find_pattern_matches(text))
    seen = {(finding.start, finding.end) for finding in pattern_findings}
    literals = (
        finding
        for finding in _find_secret_literals(text, min_score)
        if (finding.start, finding.end) not in seen
    )
    return sorted(
        [*pattern_findings, *literals],
        key=lambda f: (f.start, KINDS.index(f.kind), f.end),
    )


def _find_secret_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Yield each secret literal with its highest-scoring target, visiting each assignment at most once."""
    assignments = parse_assignments(text)
    visited = set()
    scores = _score_assignments(text, assignments)
    for index in sorted(scores, key=scores.get, reverse=True):
        stack: list[Part] = [index] if scores[index] >= min_score else []
        while stack:
            if (part := stack.pop()) not in visited:
                visited.add(part)
                if isinstance(part, int):
                    stack += assignments[part].parts
                else:
                    yield Finding(
                        "literal",
                        *part,
                        assignments[index].target,
                        scores[index],
                        part[0],
                    )


def _score_assignments(text: str, assignments: list[Assignment]) -> dict[int, float]:
    """Score each assignment to a sensitive name. Short parts are concatenated; long parts are scored separately."""
    weights = {
        i: weight
        for i, assignment in enumerate(assignments)
        if (weight := _score_name_sensitivity(assignment.target))
    }
    value_scores: list[float] = []

    def score_parts(parts: list[Part], plain: bool) -> float:
        resolved = {part: resolve_part(part, text, assignments) for part in parts}
        long_part_scores = (
            (
                value_scores[part]
                if isinstance(part, int)
                else _score_value_randomness(text[slice(*part)], plain)
            )
            for part, value in resolved.items()
            if value is None
        )
        return max(
            [
                _score_value_randomness(
                    "".join(filter(None, resolved.values())), plain
                ),
                *long_part_scores,
            ]
        )

    for assignment in assignments[: max(weights, default=0)]:
        value_scores.append(score_parts(assignment.parts, plain=False))
    return {
        i: weight * score_parts(assignments[i].parts, assignments[i].plain)
        for i, weight in weights.items()
    }


def _find_pattern_matches(text: str) -> Iterator[Finding]:
    for kind, pattern, min_length in SECRET_PATTERNS:
        for match in re.finditer(pattern, text):
            if len(match[match.lastindex]) >= min_length:
                yield Finding(
                    kind, *match.span(match.lastindex), None, 1.0, match.start()
                )


def _score_name_sensitivity(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in METADATA_WORDS or "public" in words:
        return 0.0
    return max(
        SENSITIVE_WORDS.get(term, 0.0)
        for term in [*words, *map(str.__add__, words, words[1:])]
    )


def _score_value_randomness(value: str, plain: bool) -> float:
    """Score a value from 0 (placeholders, words, sentences) to 1 (high entropy with mixed character classes)."""
    if len(value) < 6 or _PLACEHOLDER.fullmatch(value) or _IDENTIFIER.fullmatch(value):
        return 0.0
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    has_mixed_classes = (
        sum(any(map(in_class, value[1:])) for in_class in _CHARACTER_CLASSES) > 1
    )
    if has_mixed_classes:
        return min(1.0, 0.4 + entropy_bits / 100)
    return (
        0.0
        if plain or (" " in value and value[0].isupper())
        else min(0.8, 0.3 + entropy_bits / 150)
    )


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    segments, position = [], 0
    for finding in findings:
        if finding.start > position or not segments:
            segments.append(text[position : finding.start])
        position = max(position, finding.end)
    return mask.join([*segments, text[position:]])
