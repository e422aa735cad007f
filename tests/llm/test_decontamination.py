import random
import re

import pytest
from rimcast.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from rimcast.llm.joins import BROADCAST_LIMIT_KEY
from tests.llm.corpus import (
    ITEM_SCHEMA,
    ascii_lower,
    documents,
    generate_words,
    make_edge_case_rows,
)
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    collect_sorted_rows,
    total_shuffle_bytes,
    task_metrics,
)

QUESTION = " ".join(generate_words(20, seed=1))
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def brute_force_contamination(docs, items, width=13):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - width + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + width]), set()).add(
                item_id
            )
    for doc_id, text, *_ in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= ngram_index[ngram] - {None}
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids)
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


@pytest.mark.parametrize(
    "limit",
    ["1000000", "400", "0"],
    ids=["hash set", "bloom filter", "full bloom filter"],
)
def test_overlapping_ngrams_and_short_items_match_brute_force(spark, limit):
    rng = random.Random(3)

    def generate_text(length):
        return "".join(
            rng.choice("aBÉé7") + rng.choice([" ", "_", ", ", "\n"])
            for _ in range(length)
        )

    items = [(item_id, generate_text(rng.randrange(3, 9))) for item_id in range(15)] + [
        (None, generate_text(4)),
        (20, None),
        (21, "?!"),
    ]
    docs = [
        (doc_id, generate_text(rng.randrange(90))) for doc_id in range(60)
    ] + make_edge_case_rows()
    with configured(spark, {BROADCAST_LIMIT_KEY: limit}):
        marked_df = mark_contamination(
            documents(spark, docs),
            make_df(spark, ITEM_SCHEMA, items + items[:2]),
            window_words=5,
        )
        assert_same_rows(
            collect_sorted_rows(marked_df, *RESULT_COLUMNS),
            list(brute_force_contamination(docs, items, width=5)),
        )


def test_avoids_ngram_shuffle_when_benchmark_exceeds_broadcast_limit(spark, event_log):
    items = [
        (i, " ".join(generate_words(4 + i % 30, seed=1000 + i))) for i in range(120)
    ]
    docs = [
        (i, " ".join([*generate_words(5000, seed=i), items[i][1]])) for i in range(40)
    ]
    with configured(spark, {BROADCAST_LIMIT_KEY: "10000"}), task_metrics(
        spark, event_log
    ) as metrics:
        actual = collect_sorted_rows(
            mark_contamination(
                documents(spark, docs), make_df(spark, ITEM_SCHEMA, items)
            ),
            *RESULT_COLUMNS,
        )
    assert_same_rows(actual, list(brute_force_contamination(docs, items)))
    shuffle_records = (
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for tasks in metrics.values()
        for task in tasks
    )
    assert sum(shuffle_records) < 0.05 * 40 * 5000


def test_avoids_clean_text_shuffle_when_matches_exceed_broadcast_limit(
    spark, event_log
):
    docs = [
        (doc_id, " ".join(generate_words(150, doc_id)) + f" {QUESTION}" * (doc_id < 60))
        for doc_id in range(2000)
    ]
    with configured(spark, {BROADCAST_LIMIT_KEY: "2000"}):
        clean_df = drop_contaminated(
            documents(spark, docs), make_df(spark, ITEM_SCHEMA, [(7, QUESTION)])
        )
        with task_metrics(spark, event_log) as metrics:
            assert_same_rows(collect_sorted_rows(clean_df, "doc_id", "text"), docs[60:])
    assert 0 < total_shuffle_bytes(metrics) < 0.1 * sum(len(text) for _, text in docs)


def test_short_item_at_end_of_text_counts_only_matched_words(spark):
    items = [(1, "red fox"), (2, "red fox runs"), (3, "red fox runs far off")]
    docs = [(1, "A red fox"), (2, "A red fox runs far"), (3, "red")]
    actual = collect_sorted_rows(
        mark_contamination(documents(spark, docs), make_df(spark, ITEM_SCHEMA, items)),
        *RESULT_COLUMNS,
    )
    assert actual == [
        (1, 3, 2, ["1"], True),
        (2, 5, 3, ["1", "2"], True),
        (3, 1, 0, [], False),
    ]


def test_flags_five_percent_overlap_regardless_of_position(spark):
    ngram = QUESTION.title().split()[3:16]
    docs = [
        (size, " ".join(generate_words(size - 13, seed=2) + ngram))
        for size in (13, 260, 261, 100_000)
    ]
    docs.append((12, " ".join(ngram[:12])))
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(7, QUESTION)])
    actual = collect_sorted_rows(
        mark_contamination(documents(spark, docs), benchmark_df),
        "doc_id",
        "n_hit",
        "contaminated",
    )
    assert sorted(actual) == [
        (12, 0, False),
        (13, 13, True),
        (260, 13, True),
        (261, 13, False),
        (100_000, 13, False),
    ]


def test_span_removal_preserves_surrounding_text(spark):
    docs = [
        (1, f"» Intro, Émile: {QUESTION.title()}. Outro! {QUESTION}"),
        (2, QUESTION),
        (3, None),
        (4, "- Clean."),
    ]
    clean_df = remove_contaminated_spans(
        documents(spark, docs), make_df(spark, ITEM_SCHEMA, [(7, QUESTION)])
    )
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, "» Intro, Émile: Outro! "),
        (2, ""),
        (3, None),
        (4, "- Clean."),
    ]


def test_colliding_columns_are_preserved_by_drop_and_overwritten_by_mark(spark):
    extra_columns = (
        "n_hit",
        "contaminated",
        "_digest",
        "_found",
        "row",
        "words",
        "a.b",
    )
    docs_df = documents(spark, [(1, QUESTION), *make_edge_case_rows()], extra_columns)
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(7, QUESTION)])
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(documents(spark, make_edge_case_rows(), extra_columns))
    marked_df = mark_contamination(docs_df, benchmark_df).filter("doc_id = 1")
    assert collect_sorted_rows(marked_df, "n_hit", "_digest", "a.b") == [
        (20, "_digest", "a.b")
    ]


def test_empty_tables(spark):
    assert mark_contamination(
        documents(spark, []), make_df(spark, ITEM_SCHEMA, [(7, QUESTION)])
    ).isEmpty()
    marked_df = mark_contamination(
        documents(spark, [(1, QUESTION)]), make_df(spark, ITEM_SCHEMA, [])
    )
    assert collect_sorted_rows(marked_df, *RESULT_COLUMNS) == [(1, 20, 0, [], False)]
