"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents. A document's virtual finish time is the cumulative word count
of its queue up to and including it, divided by the source's target. Ordering all queues by finish time
keeps every prefix of the mix close to the target proportions, and the mix is truncated at the word budget.
Both running totals use range partitioning, so a very large source is distributed across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.llm.columns import (
    WORD_PATTERN,
    seeded_uniform,
    text_or_empty,
    unique_column_name,
)
from rimcast.llm.joins import prepare_join_side, get_shuffle_partitions
from rimcast.operators.numbering import with_row_number, with_running_total
from rimcast.runtime import materialize

MAX_EPOCHS = 3


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. ``schedule`` has one row per use of a document, with its virtual ``finish`` time."""

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size`` in words, its source's size and target, and the words ``taken`` from it."""
        use_counts = self.schedule.groupBy("row").agg(F.count("*").alias("uses"))
        joined = (
            self.sizes.join(use_counts, "row", "left")
            .fillna({"uses": 0})
            .join(self.targets, "queue")
        )
        return joined.selectExpr(
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            "uses * size AS taken",
            "queue.source",
            "uses",
        )

    def documents(self, position_col: str | None = None) -> DataFrame:
        """Return the input rows, each repeated once per use in the mix.

        If ``position_col`` is given, that column holds the row's word offset in the mix; sort by it to get
        the training order. Rows with the same id, source and text share a single representative row.
        """
        distinct_docs = self.docs.groupBy(_identity()).agg(
            F.first(F.struct(self.docs["*"])).alias("document")
        )
        scheduled = distinct_docs.join(
            self.schedule.select("identity", "words_before"), "identity"
        )
        if position_col:
            scheduled = scheduled.withColumn(
                "document",
                F.col("document").withField(position_col, F.col("words_before")),
            )
        return scheduled.select("document.*")

    def in_order(self) -> DataFrame:
        """Return ``documents`` in training order, partitioned evenly by word count. Written files preserve the order."""
        position_col = unique_column_name(self.docs, "position")
        num_partitions = get_shuffle_partitions(self.docs)
        (max_offset,) = self.schedule.agg(F.max("words_before")).first()
        partition_id = F.call_function(
            "div", F.col(position_col), F.lit((max_offset or 0) // num_partitions + 1)
        ).cast("int")
        return (
            self.documents(position_col)
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions(position_col)
            .drop(position_col)
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` words, defaulting to the total in ``docs`` (``doc_id``, ``source``, ``text``).

    ``weights`` has ``source`` and ``weight`` columns. The budget is allocated by weight, with each target capped
    at ``max_epochs`` times its source's size; the excess is redistributed to the other sources by weight. Each
    source ends within one document of its target. Documents are never truncated, and none is repeated until all
    documents in its source have been used. The plan depends on the rows and seed, not on partitioning or row order.

    A null source is treated like any other. Sources without a positive weight and texts without words are
    excluded; multiple weights for a source are summed. Ids may be null, and duplicate rows count as separate
    documents. Ties in finish time are broken by source. Empty input produces an empty mix.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            _identity(),
            _source_join_key(),
            word_count,
        )
    )
    positive_weights = weights.filter(F.nanvl("weight", F.lit(0)) > 0).groupBy(
        _source_join_key()
    )
    sources = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        positive_weights.agg(F.sum(F.col("weight").cast("double")).alias("weight")),
        "queue",
        "left",
    )
    sources = materialize(sources.fillna({"weight": 0.0}))
    if budget is None:
        (budget,) = sources.selectExpr("coalesce(sum(source_size), 0)").first()
    targets = prepare_join_side(_with_target_words(sources, budget, max_epochs))

    schedule = with_running_total(
        _shuffle_epochs(sizes, targets, seed),
        ["finish", "queue", "through"],
        "size",
        "words_before",
    )
    schedule = schedule.withColumn(
        "words_before", F.col("words_before") - F.col("size")
    )
    return MixPlan(
        docs,
        sizes,
        targets,
        schedule.filter(F.col("words_before") + F.col("size") / 2 <= budget),
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign weights by repeating ``cycle`` over the sources in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place", start=0
    )
    return sources.select(
        "source", F.lit(list(cycle))[F.col("place") % len(cycle)].alias("weight")
    )


def _with_target_words(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    max_words = F.col("source_size") * max_epochs
    words_per_weight = 0.0
    while True:
        is_capped = max_words < F.col("weight") * words_per_weight
        agg_exprs = F.sum(F.when(is_capped, max_words).otherwise(0)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_words, uncapped_weight = sources.agg(*agg_exprs).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.select(
                "queue",
                "source_size",
                F.least(max_words, F.col("weight") * words_per_weight).alias("target"),
            )
        words_per_weight = (budget - capped_words) / uncapped_weight


def _shuffle_epochs(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Reshuffle each source's documents for every epoch, keeping those that start before the source's target."""
    eligible = sizes.filter("size > 0").join(targets, "queue").filter("target > 0")
    doc_epochs = eligible.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.expr("ceil(target / source_size)")))
    )
    sort_keys = [
        "queue",
        "epoch",
        seeded_uniform("identity", "epoch", seed=seed),
        "identity",
        "row",
    ]
    cumulative = with_running_total(doc_epochs, sort_keys, "size", "through")
    queue_starts = prepare_join_side(
        cumulative.groupBy("queue").agg(F.expr("min(through - size) AS queue_start"))
    )
    queued = cumulative.join(queue_starts, "queue").withColumn(
        "through", F.expr("through - queue_start")
    )
    return queued.filter("through - size < target").selectExpr(
        "row",
        "identity",
        "queue",
        "size",
        "epoch",
        "through",
        "through / target AS finish",
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct("source").alias("queue")


def _identity() -> Column:
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias(
        "identity"
    )
