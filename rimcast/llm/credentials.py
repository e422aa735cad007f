"""Detection and redaction of credentials in text, including multi-part credentials.

Strong patterns are always reported. Weak patterns, such as a username, a short password or a host, also
match ordinary text, so they are reported only if an interval join finds a complementary match nearby in
the same scope. Matches never link across documents, so the join runs as a sort-merge inside the task
that holds the text, with no shuffle.
"""

import re
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rimcast.llm.columns import text_or_empty

MAX_LINK_DISTANCE = 300


class CredentialPattern(NamedTuple):
    """A regex whose only capture group is the credential value. It must be valid in both RE2 and Python."""

    name: str
    role: str
    is_strong: bool
    pattern: str
    min_length: int = 1


class CredentialMatch(NamedTuple):
    start: int
    end: int
    scope: int
    kind: CredentialPattern


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*"""
_ASSIGNMENT_PREFIX = rf"""{_ASSIGNMENT_OPERATOR}["']?"""
_SECRET_FIELDS = "passw(?:or)?d|pwd|secret|token|(?:api|_)key"
_ACCOUNT_FIELDS = "user(?:_?name)?|login|(?:client|key|account)_?s?id"

# List order breaks ties between matches with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PREFIX}([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    CredentialPattern("access", "identifier", True, r"(AKIA[A-Z0-9]{14,})"),
    CredentialPattern("hex", "digest", True, r"([0-9a-f]{16,})"),
    CredentialPattern(
        "account",
        "identifier",
        False,
        rf"(?i:{_ACCOUNT_FIELDS}){_ASSIGNMENT_PREFIX}([\w.@-]*\w)",
    ),
    CredentialPattern("account", "identifier", False, r"://([\w.%-]+):[^\s:/@]+@"),
    CredentialPattern(
        "password",
        "secret",
        False,
        rf'(?i:{_SECRET_FIELDS}){_ASSIGNMENT_OPERATOR}"([^"\n]+)"',
        4,
    ),
    CredentialPattern(
        "password",
        "secret",
        False,
        rf"(?i:{_SECRET_FIELDS}){_ASSIGNMENT_OPERATOR}'([^'\n]+)'",
        4,
    ),
    CredentialPattern(
        "password",
        "secret",
        False,
        rf"""(?i:{_SECRET_FIELDS}){_ASSIGNMENT_PREFIX}([^\s"',;&]+)""",
        4,
    ),
    CredentialPattern("password", "secret", False, r"://[\w.%-]+:([^\s:/@]+)@"),
    CredentialPattern("key", "secret", False, r"([A-Za-z0-9+/]{32,}={0,2})"),
    CredentialPattern(
        "endpoint", "endpoint", False, r"://(?:[^\s/@]+@)?([\w.-]*\w(?::\d+)?)"
    ),
    CredentialPattern(
        "endpoint",
        "endpoint",
        False,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PREFIX}([\w-]+\.[\w.-]*\w(?::\d+)?)",
    ),
    CredentialPattern(
        "endpoint", "endpoint", False, r"\b(\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?)\b"
    ),
)

# The roles that each role can link to. A bare hex string is too often a checksum to confirm a host match.
COMPLEMENTARY_ROLES = {
    "identifier": ("secret", "digest"),
    "secret": ("identifier", "endpoint"),
    "digest": ("identifier",),
    "endpoint": ("secret",),
}

# A scope ends at a blank line, a [section] header or a YAML document separator (---).
_SCOPE_BREAK = re.compile(r"\n(?=[ \t]*(?:\[[^\]\n]*\]|---)?\r?\n)")
_COMPILED_PATTERNS = [
    re.compile(kind.pattern, re.ASCII) for kind in CREDENTIAL_PATTERNS
]
_PREFILTER_PATTERN = "|".join(kind.pattern for kind in CREDENTIAL_PATTERNS)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "linked_start": pa.int32(),
        }
    )
)


def find_credentials(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, whole_matches: bool = False
) -> DataFrame:
    """Add a ``credentials`` column listing the matches in each text, ordered by start offset.

    Each match has a ``kind``, a ``start`` and an exclusive ``end`` (0-based code point offsets), and ``linked_start``,
    the start of the nearest complementary match in the same scope within ``reach`` characters, or null. Ties
    go to the earlier match. A weak match contained in another candidate is dropped. A weak secret that
    overlaps a strong match is treated as its continuation and is reported even without a link.

    An ``assign`` match covers the assigned value. With ``whole_matches`` it starts at the field name instead.

    Each row is scanned independently and in full, so other columns may be null and duplicate rows are kept.
    Null or empty text has no matches, and an empty input gives an empty result.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_credentials(texts: pa.Array) -> pa.Array:
        return pa.array(_scan_texts(texts, reach, whole_matches), _SPANS_TYPE)

    return docs.withColumn("credentials", detect_credentials(text_or_empty()))


def redact_credentials(
    docs: DataFrame, mask: str = "[REDACTED]", reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Replace the spans that ``find_credentials`` reports with ``mask``. All rows are kept; null text stays null."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, _scan_texts(texts, reach))
        return pa.array(
            [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    return docs.withColumn("text", F.coalesce(redact(text_or_empty()), "text"))


def _scan_texts(
    texts: pa.Array, reach: int, whole_matches: bool = False
) -> list[list[tuple]]:
    # Prefilter the batch with one vectorized regex so that most texts are never scanned in Python.
    candidate_flags = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        (
            _link_matches(_find_candidates(texts[index].as_py(), whole_matches), reach)
            if is_candidate
            else []
        )
        for index, is_candidate in enumerate(candidate_flags)
    ]


def _mask_spans(text: str, spans: list[tuple], mask: str) -> str:
    """Replace each run of overlapping or adjacent spans with a single mask."""
    segments, cursor = [], 0
    for _, start, end, _ in spans:
        if start > cursor or not segments:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*segments, text[cursor:]])


def _find_candidates(text: str, whole_matches: bool = False) -> list[CredentialMatch]:
    """Return the candidate matches in a text, sorted by start offset."""
    scope_breaks = [match.start() for match in _SCOPE_BREAK.finditer(text)]
    candidates = [
        CredentialMatch(
            *match.span(0 if whole_matches and kind.is_strong else 1),
            bisect_left(scope_breaks, match.start(1)),
            kind,
        )
        for kind, pattern in zip(CREDENTIAL_PATTERNS, _COMPILED_PATTERNS)
        for match in pattern.finditer(text)
        if len(match[1]) >= kind.min_length
        and (kind.name != "key" or _has_mixed_case_and_digits(match[1]))
    ]
    matches, max_end = [], 0
    for match in sorted(candidates, key=lambda candidate: candidate.start):
        if match.kind.is_strong or match.end > max_end:
            matches.append(match)
            max_end = max(max_end, match.end)
    return matches


def _has_mixed_case_and_digits(value: str) -> bool:
    return all(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )


def _link_matches(matches: list[CredentialMatch], reach: int) -> list[tuple]:
    """Link each match to the nearest complementary match in its scope, and drop isolated weak matches."""
    starts = defaultdict(list)
    ends = defaultdict(list)
    for match in matches:
        starts[match.scope, match.kind.role].append(match.start)
        insort(ends[match.scope, match.kind.role], (match.end, -match.start))
    strong_matches = [match for match in matches if match.kind.is_strong]
    strong_starts = [match.start for match in strong_matches]
    strong_ends = sorted(match.end for match in strong_matches)
    spans = []
    for match in matches:
        neighbours = []
        for join_key in (
            (match.scope, role) for role in COMPLEMENTARY_ROLES[match.kind.role]
        ):
            before, after = bisect_right(ends[join_key], (match.start, 0)), bisect_left(
                starts[join_key], match.end
            )
            neighbours += [
                (match.start - end, -neg_start)
                for end, neg_start in ends[join_key][max(before - 1, 0) : before]
            ]
            neighbours += [
                (start - match.end, start)
                for start in starts[join_key][after : after + 1]
            ]
        _, linked_start = min(
            (pair for pair in neighbours if pair[0] <= reach), default=(None, None)
        )
        overlaps_strong = bisect_left(strong_starts, match.end) > bisect_right(
            strong_ends, match.start
        )
        if (
            match.kind.is_strong
            or linked_start is not None
            or (overlaps_strong and match.kind.role == "secret")
        ):
            spans.append((match.kind.name, match.start, match.end, linked_start))
    return spans
