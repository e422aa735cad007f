import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from rimcast.llm.importance import HashedNgrams, resample
from rimcast.llm.joins import BROADCAST_LIMIT_KEY
from tests.llm.corpus import (
    ITEM_SCHEMA,
    ascii_lower,
    documents,
    generate_words,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_same_rows, configured, make_df, collect_sorted_rows


def brute_force_importance(
    docs, targets, percent=10, min_words=20, ngram_sizes=(1,), n_buckets=10_000
):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = (
            " ".join(words[start : start + n])
            for n in ngram_sizes
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(ngram.encode()) % n_buckets for ngram in ngrams]

    corpus_counts = Counter(
        bucket for _, text, *_ in docs for bucket in hash_ngrams(text)
    )
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    corpus_total = corpus_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    log_ratios = [
        math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * corpus_total
                / ((corpus_counts[b] + 1) * target_total)
            )
        )
        for b in range(n_buckets)
    ]
    rows = []
    for doc_id, text, *_ in docs:
        buckets = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        rows.append(
            (len(tokenize(text)) >= min_words, doc_id, len(buckets), weight, score)
        )
    rows.sort(key=lambda row: (not row[0], -row[4], row[1] is None, row[1] or 0))
    n_sampled = sum(row[0] for row in rows) * percent // 100
    return [
        (*row[1:], rank if rank <= n_sampled else None)
        for rank, row in enumerate(rows, 1)
    ]


def make_target_df(spark, texts):
    return make_df(spark, ITEM_SCHEMA, list(enumerate(texts)))


@pytest.mark.parametrize(
    "features", [HashedNgrams(1, 3, 97), HashedNgrams(2, 2, 70_000)], ids=str
)
def test_overlapping_ngrams_and_edge_case_rows_match_brute_force(spark, features):
    rng = random.Random(13)

    def generate_text(length):
        return "".join(
            rng.choice(["a", "B", "É", "7", "😀", "\xa0", " ", "_", ", ", "\x00"])
            for _ in range(length)
        )

    docs = [(i - 5, generate_text(2 * i)) for i in range(80)] + make_edge_case_rows()
    targets = [generate_text(200), None, "", "?!", generate_text(30)]
    sample = resample(
        documents(spark, docs),
        make_target_df(spark, targets),
        percent=40,
        min_words=9,
        features=features,
    )
    ngram_sizes = range(features.shortest, features.longest + 1)
    assert_same_rows(
        collect_sorted_rows(sample.scores()),
        brute_force_importance(docs, targets, 40, 9, ngram_sizes, features.n_buckets),
    )


def test_score_ties_are_broken_by_ascending_doc_id(spark):
    docs = [(i, "same words") for i in range(600)]
    ranked_df = resample(
        documents(spark, docs), make_target_df(spark, []), percent=100, min_words=2
    ).scores()
    sort_keys = [
        (-score, doc_id)
        for _, score, doc_id in sorted(
            collect_sorted_rows(ranked_df, "rank", "score", "doc_id")
        )
    ]
    assert sort_keys == sorted(sort_keys) and len(
        {score for score, _ in sort_keys}
    ) < len(docs)


@pytest.mark.parametrize("limit", ["1000000", "0"], ids=["broadcast", "shuffled"])
def test_sample_matches_target_domain_and_preserves_columns(spark, limit):
    rng = random.Random(1)
    target_vocabulary = [f"{word}ium" for word in generate_words(30, seed=1)]
    rows = [(i, " ".join(rng.choices(target_vocabulary, k=50))) for i in range(20)]
    rows += [(i, generate_prose(400, seed=i)) for i in range(20, 200)] + rows[:1]
    extra_columns = ("identity", "document", "is_drawn", "buckets", "score", "a.b")
    with configured(spark, {BROADCAST_LIMIT_KEY: limit}):
        sample = resample(
            documents(spark, rows, (*extra_columns, "rank")),
            make_target_df(spark, [" ".join(target_vocabulary * 9000)]),
        )
        sampled_docs = sample.documents().toArrow()
    assert collect_sorted_rows(sampled_docs, "doc_id", "rank") == collect_sorted_rows(
        sample.scores().filter("rank > 0"), "doc_id", "rank"
    )
    assert set(collect_sorted_rows(sampled_docs.drop_columns("rank"))) < set(
        collect_sorted_rows(documents(spark, rows, extra_columns))
    )
    assert (
        len(sampled_docs) == 20
        and sum(doc_id < 20 for doc_id in sampled_docs["doc_id"].to_pylist()) >= 18
    )


def test_empty_corpus_returns_no_rows(spark):
    sample = resample(documents(spark, []), make_target_df(spark, ["some words"]))
    assert sample.scores().isEmpty() and sample.documents().isEmpty()
