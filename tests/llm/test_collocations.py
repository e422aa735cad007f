import random
import re
from collections import Counter

import pytest

from rimcast.llm import phrase_counts
from rimcast.llm.collocations import mine_collocations, score_phrases
from tests.llm.corpus import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    get_physical_plan,
)
from tests.support import assert_same_rows, configured, collect_sorted_rows

# Tiny range partitions and Arrow batches separate nearly every phrase from its prefixes and extensions.
MANY_PARTITIONS_CONFIG = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    "spark.sql.execution.arrow.maxBytesPerBatch": "200",
}


def brute_force_collocations(
    docs, longest=3, min_count=10, nested_percent=50, per_language=2000
):
    counts_by_language = {}
    for _, text, lang, *_ in docs:
        counts = counts_by_language.setdefault(
            "und" if lang is None else lang, Counter()
        )
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts.update(
                tuple(words[start : start + n])
                for n in range(1, longest + 1)
                for start in range(len(words) - n + 1)
            )
    for lang, ngram_counts in counts_by_language.items():
        total_words, scored = (
            sum(count for phrase, count in ngram_counts.items() if len(phrase) == 1),
            [],
        )
        candidates = [
            phrase
            for phrase, count in ngram_counts.items()
            if len(phrase) > 1 and count >= min_count
        ]
        nested_phrases = {
            inner
            for outer in candidates
            for inner in (
                outer[start:end]
                for end in range(len(outer) + 1)
                for start in range(end)
            )
            if inner != outer
            and 100 * ngram_counts[outer] >= nested_percent * ngram_counts[inner]
        }
        for phrase in set(candidates) - nested_phrases:
            splits = (
                (ngram_counts[phrase[:k]], ngram_counts[phrase[k:]], k)
                for k in range(1, len(phrase))
            )
            score, _, left_count, right_count = min(
                (10**6 * ngram_counts[phrase] ** 2 // (a * b), k, a, b)
                for a, b, k in splits
            )
            scored.append(
                (
                    " ".join(phrase),
                    ngram_counts[phrase],
                    left_count,
                    right_count,
                    total_words,
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[:per_language], 1)
        )


def generate_random_docs(seed):
    """Generate documents from a small vocabulary in which some words extend others by a byte that sorts before space."""
    rng = random.Random(seed)
    vocabulary = [
        "a",
        "A",
        "a\x01",
        "ab",
        "É",
        "é",
        "😀",
        "￮",
        "new york",
        "x\xa0y",
        "-",
    ]
    separators = [" "] * 20 + ["\t", "  ", ". ", ",", "\n", "\x0b", "\r\n", "?!"]
    return [
        (
            doc_id,
            "".join(
                rng.choice(vocabulary) + rng.choice(separators) for _ in range(doc_id)
            ),
            lang,
        )
        for doc_id, lang in enumerate(
            rng.choices(["en", "und", None, "", "é n\n"], k=120)
        )
    ]


def test_matches_brute_force_with_edge_cases_and_column_name_collisions(spark):
    rows = generate_random_docs(seed=1) + make_edge_case_rows()
    docs = documents(
        spark, rows, extra=("words", "count", "key", "group", "phrase", "rank", "a.b")
    )
    assert_same_rows(
        collect_sorted_rows(mine_collocations(docs, per_language=40)),
        list(brute_force_collocations(rows, per_language=40)),
    )


def test_matches_brute_force_with_multistage_counting_and_small_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(phrase_counts, "MAX_FAN_OUT", 3)
    rows = generate_random_docs(seed=2)
    options = {"longest": 4, "min_count": 2, "nested_percent": 80}
    with configured(spark, MANY_PARTITIONS_CONFIG):
        actual = collect_sorted_rows(
            mine_collocations(documents(spark, rows).repartition(7), **options)
        )
    assert_same_rows(actual, list(brute_force_collocations(rows, **options)))


def test_drops_phrase_nested_in_one_at_least_half_as_frequent(spark):
    text = (
        "New York City. " * 10
        + "new york! " * 10
        + "Los Angeles County, " * 10
        + "los angeles\n" * 11
    )
    assert sorted(
        collect_sorted_rows(mine_collocations(documents(spark, [(1, text, "en")])))
    ) == [
        ("en", 1, "los angeles", 21, 21, 21, 102, 1_000_000),
        ("en", 2, "new york city", 10, 20, 10, 102, 500_000),
        ("en", 3, "los angeles county", 10, 21, 10, 102, 476_190),
    ]


def test_scores_are_exact_beyond_64_bits_and_need_no_hashing(spark):
    phrase_count = 3 * 10**14
    left_count = 9 * 10**14 + 1
    right_count = 10**15
    counts = [
        ("en", [], 10**16),
        ("en", ["x"], left_count),
        ("en", ["y"], right_count),
        ("en", ["x", "y"], phrase_count),
    ]
    scored = score_phrases(
        spark.createDataFrame(counts, "lang string, words array<string>, count long")
    )
    assert (
        collect_sorted_rows(scored, "phrase", "score") == [("x y", 99_999)]
        and 10**6 * phrase_count * phrase_count // (left_count * right_count) == 99_999
    )
    assert "hash" not in get_physical_plan(scored).lower()


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " .", "en")]], ids=["no rows", "no words"]
)
def test_corpus_without_words_returns_no_phrases(spark, rows):
    assert mine_collocations(documents(spark, rows)).isEmpty()
