"""Collocation mining over n-gram counts sorted in prefix and suffix order.

In prefix order, a phrase immediately precedes all of its extensions. A merge join over the count streams of each
n-gram length therefore finds the count of every prefix and of the most frequent right extension. The same pass
in suffix order finds the suffixes and left extensions. A final sort merges both results. No hash lookups are
needed, and because the streams are range-partitioned, phrases that share a very frequent word are spread over
many tasks. The layout follows Heafield et al., "Scalable Modified Kneser-Ney Language Model
Estimation" (2013).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rimcast.llm.phrase_counts import count_phrases
from rimcast.operators.numbering import rank_within_groups
from rimcast.operators.relational import union_by_name
from rimcast.runtime import materialize, run_concurrently

# Scores are fixed-point integers, in millionths.
SCALE = 1_000_000

_RELATED_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "words": pa.list_(pa.string()),
        "heads": pa.list_(pa.int64()),
        "extension": pa.int64(),
    }
)


def mine_collocations(
    docs: DataFrame,
    longest: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    per_language: int = 2000,
) -> DataFrame:
    """Return the top ``per_language`` phrases of 2 to ``longest`` words per language in ``docs`` (``lang``, ``text``).

    Candidates need at least ``min_count`` occurrences. See ``count_phrases`` for tokenization and ``score_phrases``
    for the other columns. ``rank`` starts at 1 and orders by score descending, count descending, then phrase bytes.

    Texts are never truncated, and duplicate rows are counted each time. Null text is treated as empty and a null
    language as ``und``. IDs and other columns are ignored. Languages without candidates and empty inputs
    produce no rows.
    """
    if longest < 2 or min_count < 1:
        raise ValueError("Phrases need room for two words and at least one occurrence")
    scored = materialize(
        score_phrases(count_phrases(docs, longest, min_count), nested_percent)
    )
    ranked = rank_within_groups(
        scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], "rank"
    )
    return ranked.where(F.col("rank") <= per_language).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def score_phrases(counts: DataFrame, nested_percent: int = 50) -> DataFrame:
    """Score every multi-word phrase in the output of ``count_phrases`` using exact arithmetic.

    A phrase that occurs ``a`` times among the ``n`` words of its language, split into a prefix and a suffix that
    occur ``l`` and ``r`` times, scores ``a * a / (l * r)`` in integer millionths. The lowest-scoring split is used,
    with ties going to the first. A phrase is dropped if a longer one containing it is at least ``nested_percent``
    percent as frequent.
    """
    reversed_words = {"words": F.reverse("words")}
    sides = run_concurrently(
        [
            lambda: _with_related_counts(counts).withColumnRenamed("heads", "left"),
            lambda: _with_related_counts(counts.withColumns(reversed_words))
            .withColumns(reversed_words)
            .withColumnRenamed("heads", "right"),
        ]
    )
    merged = (
        union_by_name(sides)
        .repartitionByRange("lang", "words")
        .groupBy("lang", "words")
    )
    merged = merged.agg(
        *(F.max(name).alias(name) for name in ("left", "right", "extension"))
    )
    length = F.size("words")
    extension_count = F.col("extension")
    count = F.get("left", length)

    def score_split(split_index: Column) -> Column:
        left = F.col("left")[split_index]
        right = F.col("right")[length - split_index]
        score = F.call_function(
            "div", _to_decimal(count) * count * SCALE, _to_decimal(left) * right
        )
        return F.struct(
            score.alias("score"),
            split_index.alias("after"),
            left.alias("l"),
            right.alias("r"),
        )

    non_nested = merged.where(
        (length >= 2)
        & ((extension_count == 0) | (100 * extension_count < nested_percent * count))
    )
    min_split = F.array_min(F.transform(F.sequence(F.lit(1), length - 1), score_split))
    return non_nested.withColumn("cut", min_split).select(
        "lang",
        F.array_join("words", " ").alias("phrase"),
        count.alias("a"),
        "cut.l",
        "cut.r",
        F.col("left")[0].alias("n"),
        "cut.score",
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19, 0)")


def _with_related_counts(counts: DataFrame) -> DataFrame:
    """Add ``heads``, the counts of each phrase's first 0, 1, 2... words, and ``extension``, its top extension count.

    A phrase whose extensions continue into later batches gets an extra row from each, with null ``heads``.
    """
    position_columns = {
        "slice": F.spark_partition_id(),
        "position": F.monotonically_increasing_id(),
    }
    sorted_counts = materialize(
        counts.orderBy("lang", "words").withColumns(position_columns)
    )
    carry_over_by_partition = _get_carry_over_counts(sorted_counts)

    def merge_join_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carry_over = None
        for batch in filter(len, batches):
            carry_over = carry_over or list(
                carry_over_by_partition[batch["slice"][0].as_py()]
            )
            yield from _merge_join_batch(batch, carry_over)

    return materialize(
        sorted_counts.drop("position").mapInArrow(
            merge_join_partition, from_arrow_schema(_RELATED_COUNTS_SCHEMA)
        )
    )


def _get_carry_over_counts(sorted_counts: DataFrame) -> dict[int, list[int]]:
    """Map each partition ID to the count of the last phrase of each length before that partition."""
    last_counts = sorted(
        sorted_counts.groupBy("slice", F.size("words"))
        .agg(F.max_by("count", "position"))
        .collect()
    )
    latest_by_length = [0] * (
        max((length for _, length, _ in last_counts), default=0) + 1
    )
    carry_over_by_partition = {}
    for partition_id, length, count in last_counts:
        carry_over_by_partition.setdefault(partition_id, list(latest_by_length))
        latest_by_length[length] = count
    return carry_over_by_partition


def _merge_join_batch(
    batch: pa.RecordBatch, carry_over: list[int]
) -> Iterator[pa.RecordBatch]:
    """Merge-join the batch with each length's count stream, updating ``carry_over`` in place with the last counts."""
    lengths = pc.list_value_length(batch["words"]).to_numpy()
    counts = batch["count"].to_numpy()
    prefix_counts = np.empty((len(batch), len(carry_over)), np.int64)
    extension_counts = np.empty(len(batch), np.int64)
    (first_row,), boundary_rows = batch[:1].to_pylist(), []
    for length in range(len(carry_over)):
        is_current_length = lengths == length
        is_extension = lengths == length + 1
        stream = np.append(carry_over[length], counts[is_current_length])
        cursor = np.cumsum(is_current_length)
        max_extensions = np.zeros(len(stream), np.int64)
        np.maximum.at(max_extensions, cursor[is_extension], counts[is_extension])
        (
            prefix_counts[:, length],
            extension_counts[is_current_length],
            carry_over[length],
        ) = (stream[cursor], max_extensions[1:], stream[-1])
        if max_extensions[0]:
            boundary_rows.append(
                {
                    "lang": first_row["lang"],
                    "words": first_row["words"][:length],
                    "extension": max_extensions[0],
                }
            )
    flat_prefix_counts = prefix_counts[np.arange(len(carry_over)) <= lengths[:, None]]
    prefix_count_lists = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths + 1)), flat_prefix_counts
    )
    yield pa.record_batch(
        [batch["lang"], batch["words"], prefix_count_lists, extension_counts],
        schema=_RELATED_COUNTS_SCHEMA,
    )
    yield pa.RecordBatch.from_pylist(boundary_rows, _RELATED_COUNTS_SCHEMA)
