"""The low-quality and garbled texts in these tests are synthetic."""

import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F
from rimcast.llm.quality_rules import Rule, apply_rules, plan_cascade
from tests.llm.corpus import documents, generate_words, generate_prose, words_of
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def passes_reference_rules(text):
    n_words, n_chars, n_symbols, n_duplicate_lines, n_repeated_words = (
        brute_force_metrics(text)
    )
    text, category_counts = text or "", Counter(map(unicodedata.category, text or ""))
    return (
        n_words
        >= max(10, 5 * n_repeated_words, 4 * n_symbols, 10 * text.count("\ufffd"))
        and 2 * n_duplicate_lines
        <= sum(bool(words_of(line)) for line in text.split("\n"))
        and 2 * max(n_words, category_counts["Lu"], len(re.findall("[0-9]", text)))
        <= n_chars
        <= 20 * n_words
        and "lorem ipsum dolor" not in text.lower()
    )


def test_each_defect_is_reported_by_the_matching_rule(spark):
    words = generate_words(60, seed=1)
    text_by_rule = {
        "too_few_words": "Only a few words.",
        "repeated_phrases": " ".join(words + words[:20]),
        "repeated_lines": "\n".join(
            [" ".join(words), "Menu", "Home", "Menu", "Menu", "Home", "Home"]
        ),
        "symbols": " ".join(f"{word}$$" for word in words),
        "word_length": " ".join(word * 8 for word in words),
        "capitals": " ".join(words).upper(),
        "digits": " ".join(map(str, range(1000, 1060))),
        "broken_encoding": " ".join(words).replace("a", "�"),
        "placeholder_text": "Lorem ipsum dolor " + " ".join(words),
        None: generate_prose(60, seed=1),
    }
    result_df = apply_rules(documents(spark, list(enumerate(text_by_rule.values()))))
    expected = [(text, rule, rule is None) for rule, text in text_by_rule.items()]
    assert_same_rows(
        collect_sorted_rows(result_df, "text", "failed_rule", "kept"), expected
    )


def test_cascade_orders_cheap_selective_rules_first_and_redundant_rules_last(spark):
    def make_slow_predicate(predicate):
        return lambda metrics: (
            F.length(F.sha2(F.repeat(metrics["text"], 20_000), 512)) > 0
        ) & predicate(metrics["text"])

    docs = documents(
        spark,
        [(doc_id, "abcd"[doc_id % 4] + " some more text") for doc_id in range(400)],
    )
    rules = [
        Rule("redundant", make_slow_predicate(lambda text: text < "c")),
        Rule("slow", make_slow_predicate(lambda text: text.startswith("c"))),
        Rule("cheap", lambda metrics: metrics["text"] < "c"),
    ]
    steps = [
        (step.rule.name, step.rejected_share) for step in plan_cascade(docs, rules)
    ]
    assert steps == [("cheap", 0.5), ("slow", 0.5), ("redundant", 0.0)]


def test_rejection_short_circuits_later_rules(spark):
    empty_rule = Rule("empty", lambda metrics: metrics["n_words"] == 0)
    division_rule = Rule(
        "divides", lambda metrics: 2 / metrics["n_words"] < 1, guard="empty"
    )
    docs = documents(
        spark, [(1, None), (2, "word"), *((3, "three more words") for _ in range(50))]
    )
    result_df = apply_rules(docs, [empty_rule, division_rule])
    assert set(collect_sorted_rows(result_df, "doc_id", "failed_rule")) == {
        (1, "empty"),
        (2, None),
        (3, "divides"),
    }
    with pytest.raises(ValueError, match="listed before"):
        apply_rules(docs, [division_rule, empty_rule])


def test_handles_empty_input_and_empty_rule_list(spark):
    assert apply_rules(documents(spark, [])).isEmpty()
    assert collect_sorted_rows(
        apply_rules(documents(spark, [(1, None)]), rules=[]), "kept"
    ) == [(True,)]
