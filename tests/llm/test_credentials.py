"""All keys, passwords, accounts and hosts in this module are fake test data."""

import hashlib
import random
import re

from rimcast.llm import credentials
from rimcast.llm.credentials import (
    COMPLEMENTARY_ROLES,
    find_credentials,
    redact_credentials,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import collect_sorted_rows

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "madeUp0Key" * 4

STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def strong_spans(text, whole_matches=False):
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_credential_parts(spark, texts):
    parts_by_id = dict(
        collect_sorted_rows(
            find_credentials(documents(spark, list(enumerate(texts)))),
            "doc_id",
            "credentials",
        )
    )
    return [parts_by_id[doc_id] for doc_id in range(len(texts))]


def test_strong_patterns_match_brute_force_on_random_text(spark):
    rng = random.Random(2)
    fragments = ["token", "API_key", "paſſword", "=", ": ", '"', " ", "\n", "😀"]
    fragments += ["AKIA", "ABCDEFG", "0123abcd", "x-y", "user"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(600)]
    actual = [
        [tuple(part.values())[:3] for part in parts if part["kind"] in STRONG_PATTERNS]
        for parts in extract_credential_parts(spark, texts)
    ]
    assert actual == list(map(strong_spans, texts))
    assert {span[0] for spans in actual for span in spans} == set(STRONG_PATTERNS)


def brute_force_links(text, max_distance):
    parts = credentials._find_candidates(text)
    for part in parts:
        gaps = [
            (max(other.start - part.end, part.start - other.end), other)
            for other in parts
        ]
        neighbours = [
            (gap, other.start)
            for gap, other in gaps
            if 0 <= gap <= max_distance
            and other.kind.role in COMPLEMENTARY_ROLES[part.kind.role]
            and not re.search(
                "\n *\n",
                text[min(part.start, other.start) : max(part.start, other.start)],
            )
        ]
        overlaps_strong_match = part.kind.role == "secret" and any(
            gap < 0 and other.kind.is_strong for gap, other in gaps
        )
        if neighbours or overlaps_strong_match or part.kind.is_strong:
            yield part.kind.name, part.start, part.end, (
                min(neighbours)[1] if neighbours else None
            )


def test_links_match_brute_force_on_random_text(spark):
    rng, fragments = random.Random(6), [
        FAKE_ACCESS_KEY_ID,
        FAKE_SECRET_KEY,
        "user=al",
        "pwd=abcd",
        "token=",
        "host=db.example",
        "192.0.2.7",
    ]
    fragments += [
        "0123abcd" * 2,
        "sql://bo:s3c!@",
        "!",
        '"',
        "😀",
        "\n",
        "\n\n",
        *[" "] * 8,
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    actual = collect_sorted_rows(
        find_credentials(documents(spark, enumerate(texts)), reach=12),
        "text",
        "credentials",
    )
    for text, parts in actual:
        assert [tuple(part.values()) for part in parts] == list(
            brute_force_links(text, 12)
        )
    assert (
        len(
            {
                part["kind"]
                for _, parts in actual
                for part in parts
                if part["linked_start"]
            }
        )
        == 7
    )


def test_redaction_masks_entire_password(spark):
    cases = {
        "password=correcthorse!battery#9 next": "password=*** next",
        'apikey: "correcthorse battery; staple".': 'apikey: "***".',
    }
    redacted_df = redact_credentials(documents(spark, enumerate(cases)), mask="***")
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate(cases.values())
    )


def test_weak_matches_require_nearby_complementary_part(spark):
    cases = {
        f"The build id is {FAKE_SECRET_KEY}.": [],
        "user=alice host=db.example.org": [],
        "pwd=hunter2": [],
        f"😀 {FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        "login: alice\npwd=hunter2": [("account", "alice"), ("password", "hunter2")],
        "sql://bob:s3c!@db.example:5432/x": [
            ("account", "bob"),
            ("password", "s3c!"),
            ("endpoint", "db.example:5432"),
        ],
        "token=made-up-token at 192.0.2.7": [
            ("assign", "made-up-token"),
            ("endpoint", "192.0.2.7"),
        ],
        f"commit {'ab12' * 5} at https://example.org": [("hex", "ab12" * 5)],
        f"secret={FAKE_SECRET_KEY} user=al": [
            ("assign", FAKE_SECRET_KEY),
            ("account", "al"),
        ],
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY_ID)],
        f"{FAKE_ACCESS_KEY_ID}\n[other profile]\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
        f"{FAKE_ACCESS_KEY_ID}{' ' * 300}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        f"{FAKE_SECRET_KEY}{' ' * 301}{FAKE_ACCESS_KEY_ID}": [
            ("access", FAKE_ACCESS_KEY_ID)
        ],
    }
    actual = zip(cases, extract_credential_parts(spark, list(cases)))
    assert {
        text: [(part["kind"], text[part["start"] : part["end"]]) for part in parts]
        for text, parts in actual
    } == cases


def test_parts_link_to_nearest_complementary_part_in_long_text(spark):
    entry = "user=al pwd=abcd" + " " * 9
    parts, (_, equidistant_part, _) = extract_credential_parts(
        spark, [entry * 20_000, "user=al  pwd=abcd user=bo"]
    )
    assert [part["linked_start"] - part["start"] for part in parts] == [7, -7] * 20_000
    assert equidistant_part["linked_start"] == 5


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark):
    raw_row = (1, f'é token="{"0f" * 10}" for user=al.')
    redacted_row = (1, 'é token="***" for user=***.')
    extra_columns = ("credentials", "_found", "a.b")
    redacted_df = redact_credentials(
        documents(spark, [raw_row, raw_row, *make_edge_case_rows()], extra_columns),
        mask="***",
    )
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(
        documents(
            spark, [redacted_row, redacted_row, *make_edge_case_rows()], extra_columns
        )
    )
    assert collect_sorted_rows(
        find_credentials(documents(spark, make_edge_case_rows(), extra_columns)),
        "credentials",
    ) == len(make_edge_case_rows()) * [([],)]
    assert find_credentials(documents(spark, [])).isEmpty()
