"""The low-quality texts in these tests are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from rimcast.llm import sampling
from rimcast.llm.columns import seeded_uniform
from rimcast.llm.quality_classifier import fit_quality_scorer
from rimcast.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    LabelModel,
    with_votes,
)
from tests.llm.corpus import documents, generate_prose, read_sample_rows, words_of
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def labels(data_dir):
    return {
        doc_id: is_good
        for doc_id, is_good in read_sample_rows(data_dir, "labels", "doc_id", "quality")
        if is_good is not None
    }


def assert_matches_labels(labels, scored_df):
    kept_by_id = dict(collect_sorted_rows(scored_df, "doc_id", "kept"))
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, is_good in labels.items() if is_good])
        >= 0.99
    )
    assert (
        np.mean(
            [kept_by_id[doc_id] for doc_id, is_good in labels.items() if not is_good]
        )
        <= 0.1
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, GOOD, BAD)
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.8)
    model = LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )
    is_good = true_labels[:, 0] == GOOD
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean((votes.sum(axis=1) >= 0) == is_good) + 0.03
    )


def test_unusual_word_endings_are_labelled_bad_in_any_script(spark):
    normal_words = ["cat", "Été,", "42.", '"so".', "𠀀", "(𠀀)."]
    odd_words = ["cat!!", "-", "😀", "a/", "..."]
    expected = {
        "\n ".join([word] * 6): [BAD if word in odd_words else ABSTAIN]
        for word in normal_words + odd_words
    }
    votes_df = with_votes(
        documents(spark, enumerate(expected)),
        {"odd_words": LABELLING_FUNCTIONS["odd_words"]},
    )
    assert dict(collect_sorted_rows(votes_df)) == expected


@pytest.mark.parametrize("count", [0, 1, 40])
def test_keeps_all_documents_in_clean_corpus(spark, count):
    docs = documents(
        spark,
        [
            (doc_id, generate_prose(20 + 9 * doc_id, seed=doc_id))
            for doc_id in range(count)
        ],
    )
    assert fit_quality_scorer(docs).keep_good(docs).count() == count


def with_blanks_and_duplicates(docs, n_blanks, n_duplicates, duplicate_text):
    padding_df = docs.sparkSession.range(n_blanks + n_duplicates).select(
        F.when(F.col("id") < n_duplicates, duplicate_text)
        .when(F.col("id") % 1000 == 0, " \n")
        .alias("text")
    )
    return docs.unionByName(padding_df, allowMissingColumns=True)


@pytest.mark.parametrize(("size", "spare"), [(1, 50), (40, 50), (40, -40), (500, 50)])
def test_samples_distinct_texts_with_lowest_hashes(spark, monkeypatch, size, spare):
    monkeypatch.setattr(sampling, "_SPARE_TEXTS", spare)
    docs = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(300)])
    sorted_texts = [
        text
        for _, text in sorted(
            docs.select(seeded_uniform("text", seed=0), "text").collect()
        )
    ]
    padded_df = with_blanks_and_duplicates(docs, 20_000, 20_000, sorted_texts[0])
    assert sorted(
        text
        for (text,) in collect_sorted_rows(
            sampling.sample_distinct_texts(padded_df, size), "text"
        )
    ) == sorted(sorted_texts[:size])


def test_model_is_unaffected_by_many_blanks_and_duplicates(spark):
    good_texts = [generate_prose(150 + i, seed=i) for i in range(80)]
    spam_texts = [f"BUY!! NOW!! $$$ #{i} *** " * (30 + i) for i in range(20)]
    docs = documents(spark, enumerate(good_texts + spam_texts))
    baseline_scorer, padded_scorer = map(
        fit_quality_scorer,
        (docs, with_blanks_and_duplicates(docs, 2_000_000, 5000, good_texts[0])),
    )
    assert np.array_equal(baseline_scorer.weights, padded_scorer.weights)
    assert sorted(
        text for (text,) in collect_sorted_rows(padded_scorer.keep_good(docs), "text")
    ) == sorted(good_texts)


def reference_quality_score(text, weights):
    def mix_hash(value):
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    def get_word_shape(word):
        word = regex.sub(r"\p{Lu}+", lambda match: "A" * min(len(match[0]), 2), word)
        return regex.sub(r"\p{N}+", "0", regex.sub(r"[\p{Ll}\p{Lo}\p{M}]+", "a", word))

    words, (*_, padding_weight, intercept) = words_of(text), weights
    shape_hashes = [
        xxhash.xxh3_64_intdigest(get_word_shape(word).encode(), 1) for word in words
    ] + [0]
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words)))
    total = 20 * padding_weight
    for i, word in enumerate(words):
        shape_bigram_hash = mix_hash(
            (shape_hashes[i] * 0x9E3779B97F4A7C15 + shape_hashes[i + 1]) % 2**64
        )
        frequency_hash = mix_hash(trigram_counts[tuple(words[i : i + 3])].bit_length())
        hashes = (
            xxhash.xxh3_64_intdigest(word.encode()),
            shape_hashes[i],
            shape_bigram_hash,
            frequency_hash,
        )
        total += sum(weights[value >> 48] for value in hashes)
    return 1 / (1 + math.exp(-total / (len(words) + 20) - intercept)) if words else 0
