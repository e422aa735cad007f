"""Moving means, cumulative means and runs of equal values over ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimcast.operators.numbering import with_row_number
from rimcast.operators.relational import union_by_name
from rimcast.runtime import broadcast_summary, materialize

CHUNK_ROWS = 100_000


def with_running_means(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    window_size: int,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add ``position``, ``moving_mean`` over up to ``window_size`` rows, and cumulative ``mean_so_far`` per group.

    Keys and values must not be null. Groups with more than ``chunk_rows`` rows are split into consecutive
    chunks. Each chunk is a separate window partition and is combined with aggregates of the preceding chunks.
    ``df`` is read more than once, so it should be cached or checkpointed.
    """
    large_groups = _find_large_groups(df, keys, chunk_rows)
    if large_groups.isEmpty():
        running_df = _with_running_aggregates(
            df, keys, order_by, value_col, window_size
        )
    else:
        chunked = _split_into_chunks(
            df, materialize(large_groups), order_by, chunk_rows
        )
        running_df = _add_chunk_offsets(
            materialize(
                _with_running_aggregates(
                    chunked, [*keys, "piece"], order_by, value_col, window_size
                )
            ),
            keys,
            window_size,
        )
    recent_sum = " + ".join(
        f"coalesce(get(recent, {lag}), 0)" for lag in range(window_size)
    )
    return running_df.selectExpr(
        *df.columns,
        "position",
        f"({recent_sum}) / size(recent) AS moving_mean",
        "total / position AS mean_so_far",
    )


def with_run_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add ``run_no``, which starts at 1 in each group and increments whenever any of ``value_cols`` changes.

    Value comparison is null-safe, but keys must not be null. Large groups are chunked as in ``with_running_means``.
    """
    df = materialize(df)
    value = F.struct(*value_cols)
    chunk_keys = [*keys, "piece"]

    def number_runs(input_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        # Lag each column separately; lagging the struct would shuffle it in addition to its source columns.
        prev_value = F.struct(
            *(F.lag(name).over(window).alias(name) for name in value_cols)
        )
        flagged = input_df.withColumn(
            "run_no",
            ((F.row_number().over(window) == 1) | (value != prev_value)).cast("int"),
        )
        return flagged.withColumn(
            "run_no",
            F.sum("run_no").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )

    large_groups = _find_large_groups(df, keys, chunk_rows)
    if large_groups.isEmpty():
        return number_runs(df, keys)
    chunked = materialize(
        number_runs(
            _split_into_chunks(df, materialize(large_groups), order_by, chunk_rows),
            chunk_keys,
        )
    )
    window = Window.partitionBy(*keys).orderBy("piece")
    chunk_summaries = chunked.groupBy(*chunk_keys).agg(
        F.max("run_no").alias("runs"),
        F.min_by(value, "run_no").alias("first"),
        F.max_by(value, "run_no").alias("last"),
    )
    continues_run = F.col("first").eqNullSafe(F.lag("last").over(window))
    chunk_summaries = chunk_summaries.withColumn(
        "new_runs", F.col("runs") - continues_run.cast("int")
    )
    offsets = chunk_summaries.select(
        *chunk_keys, (F.sum("new_runs").over(window) - F.col("runs")).alias("shift")
    )
    return chunked.join(offsets, chunk_keys).selectExpr(
        *df.columns, "run_no + shift AS run_no"
    )


def _find_large_groups(
    df: DataFrame, keys: Sequence[str], chunk_rows: int
) -> DataFrame:
    """Return the keys of the groups with more than ``chunk_rows`` rows.

    Counting every group would shuffle nearly one row per input row. Instead, count hash buckets that average
    a quarter of the limit, then count individual groups only in the buckets that exceed the limit.
    """
    bucket = F.pmod(F.xxhash64(*keys), 4 * df.count() // chunk_rows + 1)
    is_large = F.col("count") > chunk_rows
    large_buckets = broadcast_summary(
        df.groupBy(bucket.alias("_bucket")).count().filter(is_large).drop("count")
    )
    candidates = df.join(large_buckets, bucket == F.col("_bucket"), "left_semi")
    return candidates.groupBy(*keys).count().filter(is_large).drop("count")


def _with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    window_size: int,
) -> DataFrame:
    """Add the running count, the running total and an array of ``recent`` values, newest first."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_df = df.withColumns(
        {
            "position": F.row_number().over(window).cast("bigint"),
            "total": F.sum(value_col).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "recent": F.array(
                value_col,
                *(F.lag(value_col, lag).over(window) for lag in range(1, window_size)),
            ),
        }
    )
    return running_df.withColumn(
        "recent", F.expr(f"slice(recent, 1, int(least(position, {window_size})))")
    )


def _split_into_chunks(
    df: DataFrame, large_groups: DataFrame, order_by: Sequence[str], chunk_rows: int
) -> DataFrame:
    keys = large_groups.columns
    numbered = with_row_number(
        df.join(large_groups, keys, "left_semi"), [*keys, *order_by], "piece"
    )
    small_group_rows = df.join(large_groups, keys, "left_anti").withColumn(
        "piece", F.lit(0)
    )
    return union_by_name(
        [
            numbered.withColumn("piece", F.expr(f"piece DIV {chunk_rows}")),
            small_group_rows,
        ]
    )


def _add_chunk_offsets(
    running_df: DataFrame, keys: Sequence[str], window_size: int
) -> DataFrame:
    """Combine each chunk's running aggregates with those of the preceding chunks in its group."""
    chunk_keys = [*keys, "piece"]
    chunk_summaries = running_df.groupBy(*chunk_keys).agg(
        F.max(F.struct("position", "total", "recent")).alias("end")
    )
    window = Window.partitionBy(*keys).orderBy("piece")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunk_summaries.select(
        *chunk_keys,
        F.sum("end.position").over(preceding_window).alias("earlier_rows"),
        F.sum("end.total").over(preceding_window).alias("earlier_total"),
        F.flatten(
            F.reverse(
                F.collect_list("end.recent").over(window.rowsBetween(-window_size, -1))
            )
        ).alias("earlier_values"),
    )
    return running_df.join(
        offsets.filter("earlier_rows > 0"), chunk_keys, "left"
    ).withColumns(
        {
            "position": F.expr("position + coalesce(earlier_rows, 0)"),
            "total": F.expr("total + coalesce(earlier_total, 0)"),
            "recent": F.expr(
                f"slice(concat(recent, coalesce(earlier_values, array())), 1, {window_size})"
            ),
        }
    )
