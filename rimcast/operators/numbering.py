"""Global row numbers and running totals that avoid a single-partition window.

The table is range-partitioned and sorted. Values are computed within each partition and then offset by
the total of the preceding partitions, so only one number per partition is collected to the driver.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimcast.runtime import broadcast_summary, materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the partition ID in its upper 31 bits and the row position in its lower 33.
_PARTITION_ID_SQL = "CAST(shiftright(_id, 33) AS INT)"
_PARTITION_POSITION_SQL = f"_id % {1 << 33}"


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers. The result is sorted by ``order_by``, which should have no ties."""
    sorted_df = _place(df, order_by)
    return sorted_df.withColumn(
        output_col,
        _partition_offset(sorted_df, F.count("*"))
        + F.expr(_PARTITION_POSITION_SQL)
        + start,
    ).drop("_id")


def with_running_total(
    df: DataFrame, order_by: SortOrder, weight: str, output_col: str
) -> DataFrame:
    """Add the running total of the integer column ``weight``, including the current row."""
    return with_running_totals(df, order_by, {output_col: weight})


def with_running_totals(
    df: DataFrame, order_by: SortOrder, weights: Mapping[str, str]
) -> DataFrame:
    """Add several running totals with a single sort. ``weights`` maps each output column to the column to sum."""
    sorted_df = _place(df, order_by)
    window = Window.partitionBy(F.expr(_PARTITION_ID_SQL)).orderBy("_id")
    totals = {
        name: _partition_offset(sorted_df, F.sum(weight)) + F.sum(weight).over(window)
        for name, weight in weights.items()
    }
    return sorted_df.withColumns(totals).drop("_id")


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, for groups of any size. Group columns must not be null.

    With ``weight``, each row represents that many tied rows and gets the rank of the last one.
    """
    full_order = [*group_cols, *order_by]
    numbered = (
        with_running_total(df, full_order, weight, output_col)
        if weight
        else with_row_number(df, full_order, output_col)
    )
    preceding_count = F.col(output_col) - (F.col(weight) if weight else 1)
    offsets = broadcast_summary(
        numbered.groupBy(*group_cols).agg(F.min(preceding_count).alias("_start"))
    )
    return (
        numbered.join(offsets, list(group_cols))
        .withColumn(output_col, F.col(output_col) - F.col("_start"))
        .drop("_start")
    )


def _place(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort, add ``_id`` and materialize, so that later reads and task retries see the same partitions."""
    return materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )


def _partition_offset(sorted_df: DataFrame, agg_expr: Column) -> Column:
    totals = dict(sorted_df.groupBy(F.expr(_PARTITION_ID_SQL)).agg(agg_expr).collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION_ID_SQL}]"
    )
