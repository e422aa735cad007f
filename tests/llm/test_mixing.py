from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from rimcast.llm.columns import seeded_uniform
from rimcast.llm.mixing import cyclic_weights, plan_mix
from tests.llm.corpus import documents, make_edge_case_rows, words_of
from tests.support import assert_same_rows, make_df, collect_sorted_rows

WEIGHT_SCHEMA = {"source": "string", "weight": "double"}


def compute_exact_targets(source_sizes):
    """Cap each source's target at three times its size, redistributing the excess until no target exceeds its cap."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 3 * source_sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3.0 * source_sizes[source]
            del weights[source]


def assert_matches_targets(usage, rows):
    doc_sizes = [(doc_id, source, len(words_of(text))) for doc_id, text, source in rows]
    source_sizes = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    targets = compute_exact_targets(source_sizes)
    usage_by_source = defaultdict(list)
    expected = [(*row, source_sizes[row[1]], targets[row[1]]) for row in doc_sizes]
    assert_same_rows(
        collect_sorted_rows(usage, "doc_id", "source", "size", "source_size", "target"),
        expected,
    )
    for source, size, sampled_words, uses in collect_sorted_rows(
        usage, "source", "size", "taken", "uses"
    ):
        assert sampled_words == uses * size and uses <= 3
        if size:
            usage_by_source[source].append((size, sampled_words, uses))
    for source, (size, sampled_words, uses) in (
        (source, zip(*source_rows)) for source, source_rows in usage_by_source.items()
    ):
        assert (
            abs(sum(sampled_words) - targets[source]) < max(size)
            and max(uses) - min(uses) <= 1
        )
    assert (
        abs(sum(usage["taken"].to_pylist()) - source_sizes.total())
        <= max(size for *_, size in doc_sizes) / 2
    )


def test_edge_case_rows_and_capped_sources(spark):
    rows = make_edge_case_rows() + [
        (i, "word " * 50, "en", source) for i, source in enumerate("aZé😀" * 5)
    ]
    rows += [(i, "word " * 200, "en", "large") for i in range(100, 300)] + [
        (300, "", "en", "blank")
    ]
    docs_df = documents(
        spark,
        rows,
        extra=("size", "row", "identity", "queue", "document", "weight", "a.b"),
    )
    mix = plan_mix(docs_df, cyclic_weights(docs_df))
    usage = mix.usage().toArrow()
    mixed_df = mix.documents()
    assert_matches_targets(usage, [(row[0], row[1], row[3]) for row in rows])
    expected = [
        (doc_id, size)
        for doc_id, size, uses in collect_sorted_rows(usage, "doc_id", "size", "uses")
        for _ in range(uses)
    ]
    assert mixed_df.columns == docs_df.columns and set(
        mixed_rows := collect_sorted_rows(mixed_df)
    ) < set(collect_sorted_rows(docs_df))
    assert Counter((row[0], len(words_of(row[1]))) for row in mixed_rows) == Counter(
        expected
    )


def test_schedule_matches_sequential_weighted_fair_queueing(spark):
    # The targets are 120, 240 and 360 words. Document sizes are chosen to produce many finish-time ties.
    sizes_by_source = {"a": [10, 20] * 17, "b": [20, 40, 20], "c": [30, 60, 30, 10]}
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    docs_df = documents(
        spark,
        [
            (i, "word " * size, "en", source)
            for i, (source, size) in enumerate(doc_specs)
        ],
    )
    random_key = seeded_uniform(
        F.struct("doc_id", "source", F.xxhash64("text")), "epoch", seed=0
    )
    epoch_rows = (
        docs_df.withColumn("epoch", F.expr("explode(sequence(1L, 3L))"))
        .select("epoch", random_key, "doc_id")
        .collect()
    )
    queues = {
        source: [i for *_, i in sorted(epoch_rows) if doc_specs[i][0] == source]
        for source in sizes_by_source
    }
    targets = {"a": 120, "b": 240, "c": 360}
    scheduled_words = Counter()
    expected = []
    n_ties = 0
    while True:
        finish_times = sorted(
            ((scheduled_words[key] + doc_specs[queue[0]][1]) / targets[key], key)
            for key, queue in queues.items()
            if queue
        )
        doc_id = queues[finish_times[0][1]].pop(0)
        source, size = doc_specs[doc_id]
        if scheduled_words.total() + size / 2 > 720:
            break
        expected.append((scheduled_words.total(), doc_id))
        scheduled_words[source] += size
        n_ties += finish_times[0][0] == finish_times[1][0]
    mixed_df = plan_mix(docs_df, cyclic_weights(docs_df)).documents("position")
    assert (
        sorted(collect_sorted_rows(mixed_df, "position", "doc_id")) == expected
        and n_ties > 3
    )


def test_every_prefix_matches_weights_and_order_depends_only_on_seed(spark):
    docs_df = documents(
        spark, [(i, "ten words " * 5, "en", "abc"[i % 3]) for i in range(300)]
    )
    weights_df = make_df(
        spark,
        WEIGHT_SCHEMA,
        [("a", 1.0), ("b", 1.0), ("b", 2.0), ("c", None), ("absent", 5.0)],
    )

    def collect_schedule(df, seed):
        mixed_df = plan_mix(df, weights_df, budget=1200, seed=seed).documents(
            "position"
        )
        return sorted(collect_sorted_rows(mixed_df, "position", "source", "doc_id"))

    schedule = collect_schedule(docs_df, seed=0)
    assert [position for position, _, _ in schedule] == list(range(0, 1200, 10))
    for length, source_a_count in enumerate(
        accumulate(source == "a" for _, source, _ in schedule), 1
    ):
        assert abs(source_a_count - length / 4) <= 1
    assert {source for _, source, _ in schedule} == {"a", "b"}
    assert (
        collect_schedule(docs_df.repartition(7), seed=0)
        == schedule
        != collect_schedule(docs_df, seed=1)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_corpus_produces_empty_mix(spark, rows):
    docs_df = documents(spark, rows)
    mix = plan_mix(docs_df, cyclic_weights(docs_df))
    assert (
        collect_sorted_rows(mix.usage(), "target", "taken") == len(rows) * [(0.0, 0)]
        and mix.documents().isEmpty()
    )
