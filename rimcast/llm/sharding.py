"""Sharding along a Hilbert curve, so that a filter on any of several columns reads only a few shards.

Each column is quantised by rank, the cells are ordered by Hilbert index, and the curve is split into ranges with
equal row counts. The boundaries come from one checkpoint of keys and sizes; full rows are read a second time and
shuffled once. Only built-in Spark functions are used.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimcast.llm.columns import nested_literal, binary_search_floor, unique_column_name
from rimcast.llm.joins import find_hot_keys, get_shuffle_partitions
from rimcast.operators.numbering import with_running_total
from rimcast.runtime import materialize, run_concurrently

_BOUNDS_FILE = "_bounds.parquet"
_ROW_OVERHEAD_BYTES = 100


def shard_by_curve(
    docs: DataFrame, dimensions: Sequence[str], n_shards: int, bits: int = 8
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's zero-based position within its shard.

    ``dimensions`` are columns of any sortable type, each quantised into at most ``2 ** bits`` cells. Rows are
    ordered by curve index, then ``doc_id`` and a hash of the ``text``, so even a heavily skewed cell is spread
    across tasks and shards, regardless of its ids. Shard row counts differ by at most one.

    Nulls sort first. Duplicate rows get adjacent positions. With fewer rows than shards, some shards
    stay empty, and an empty table gives an empty result. Text length does not affect shard assignment.
    """
    if n_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "Sharding needs at least one shard, and from 1 to 63 bits in all dimensions together"
        )
    point_col, tiebreak_col, partition_col = (
        unique_column_name(docs, prefix) for prefix in ("point", "tie", "run")
    )
    axes = [
        unique_column_name(docs, f"axis{index}") for index in range(len(dimensions))
    ]
    n_partitions = get_shuffle_partitions(docs)
    coordinates = F.struct(
        *(F.col(name).alias(axis) for name, axis in zip(dimensions, axes))
    )
    docs, keys = _with_sort_keys(
        docs.withColumn(point_col, coordinates), point_col, tiebreak_col
    )
    total_rows = max(keys.count(), 1)
    axis_ranges = run_concurrently(
        partial(_Cuts.of, keys, F.col(point_col)[axis], F.lit(1), 1 << bits)
        for axis in axes
    )
    cells = {
        axis: _bucket_index(ranges.rows_before(ranges.locate()), 1 << bits, total_rows)
        for axis, ranges in zip(axes, axis_ranges)
    }
    docs, keys = (
        with_hilbert_index(df.withColumns(cells), axes, bits, "curve_index")
        for df in (docs, keys)
    )

    # Balance partitions by bytes, because the curve clusters long texts together if length is a dimension.
    partition_ranges = _Cuts.of(
        keys, F.struct("curve_index", tiebreak_col), F.col("size"), n_partitions
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy("curve_index", tiebreak_col)
    )
    sharded = (
        docs.drop(point_col)
        .withColumn(partition_col, partition_ranges.locate())
        .repartitionById(n_partitions, partition_col)
    )
    sharded = sharded.withColumn(
        "slot", partition_ranges.rows_before(F.col(partition_col)) + row_number - 1
    ).drop(partition_col, tiebreak_col)
    sharded = sharded.withColumn(
        "shard", _bucket_index(F.col("slot"), n_shards, total_rows).cast("int")
    )
    shard_start = F.call_function(
        "div", F.col("shard").cast("long") * total_rows + n_shards - 1, F.lit(n_shards)
    )
    return sharded.withColumn("slot", F.col("slot") - shard_start)


def write_shards(
    docs: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 8,
) -> DataFrame:
    """Write the result of ``shard_by_curve`` to a new folder and return a DataFrame over the written files.

    Each shard is a subfolder of Parquet files. Per-shard min/max statistics for every dimension are
    stored alongside them for ``read_shards``.
    """
    sharded = shard_by_curve(docs, dimensions, n_shards, bits)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    stored = docs.sparkSession.read.schema(sharded.schema).parquet(folder)
    bounds = stored.groupBy("shard").agg(
        F.struct(*(F.min(name).alias(name) for name in dimensions)).alias("low"),
        F.struct(*(F.max(name).alias(name) for name in dimensions)).alias("high"),
    )
    # The null column records the schema, since an empty table has no data file to infer it from.
    bounds.withColumn("row", F.lit(None).cast(stored.schema)).write.parquet(
        f"{folder}/{_BOUNDS_FILE}"
    )
    return stored


def find_overlapping_shards(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple]
) -> list[int]:
    """Return the shards whose bounds overlap all ``ranges``, which map a dimension to an inclusive ``(low, high)``."""
    bounds = spark.read.parquet(f"{folder}/{_BOUNDS_FILE}/*.parquet")
    for name, (low, high) in ranges.items():
        bounds = bounds.filter(
            (F.col("low")[name] <= high) & (F.col("high")[name] >= low)
        )
    return sorted(shard for (shard,) in bounds.select("shard").collect())


def read_shards(
    spark: SparkSession, folder: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within all ``ranges``, opening only the shards returned by ``find_overlapping_shards``."""
    schema = (
        spark.read.parquet(f"{folder}/{_BOUNDS_FILE}/*.parquet").schema["row"].dataType
    )
    df = (
        spark.read.schema(schema)
        .parquet(folder)
        .filter(F.col("shard").isin(find_overlapping_shards(spark, folder, ranges)))
    )
    return reduce(
        DataFrame.where,
        (F.col(name).between(*bounds) for name, bounds in ranges.items()),
        df,
    )


def with_hilbert_index(
    df: DataFrame, axes: Sequence[str], bits: int, output_col: str
) -> DataFrame:
    """Replace the coordinate columns in ``axes``, of ``bits`` bits each, with their Hilbert curve index.

    This follows J. Skilling, "Programming the Hilbert curve" (2004), with one projection per step so
    that all of it compiles into generated code.
    """
    first_axis = F.col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = F.lit((1 << level) - 1)
        for axis in axes:
            # If this bit is set, invert the lower bits of the first axis; otherwise swap the lower bits of both axes.
            is_set = F.getbit(axis, F.lit(level)) == 1
            swap_mask = F.when(is_set, 0).otherwise(
                first_axis.bitwiseXOR(F.col(axis)).bitwiseAND(low_mask)
            )
            new_first_axis = first_axis.bitwiseXOR(
                F.when(is_set, low_mask).otherwise(swap_mask)
            )
            df = df.withColumns(
                {axis: F.col(axis).bitwiseXOR(swap_mask)} | {axes[0]: new_first_axis}
            )
    bits_lsb_first = [
        f"getbit({axis}, {level})" for level in range(bits) for axis in reversed(axes)
    ]
    gray_code = " | ".join(
        f"shiftleft(bigint({bit}), {position})"
        for position, bit in enumerate(bits_lsb_first)
    )
    df = df.withColumn(output_col, F.expr(gray_code)).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            output_col, F.col(output_col).bitwiseXOR(F.shiftright(output_col, shift))
        )
    return df


def _with_sort_keys(
    docs: DataFrame, point_col: str, tiebreak_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a within-cell tiebreaker, and a checkpoint of only the point, tiebreaker and size.

    Rows with too many duplicates for one task get serial numbers, checkpointed so they are stable across reads.
    """
    fingerprint_col = unique_column_name(docs, "fingerprint")
    salt_count_col = unique_column_name(docs, "lanes")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES).alias(
        "size"
    )
    fingerprinted = docs.withColumn(fingerprint_col, F.xxhash64("doc_id", "text"))

    def with_tiebreaker(df: DataFrame, serial: Column) -> DataFrame:
        tiebreaker = F.struct(
            "doc_id", fingerprint_col, serial.cast("long").alias("serial")
        )
        return df.withColumn(tiebreak_col, tiebreaker).drop(fingerprint_col)

    keyed = with_tiebreaker(fingerprinted, F.lit(0))
    keys = materialize(keyed.select(point_col, tiebreak_col, size))
    hot_keys = find_hot_keys(
        keys.select(f"{tiebreak_col}.{fingerprint_col}"),
        fingerprint_col,
        salt_count_col,
    )
    if hot_keys.isEmpty():
        return keyed, keys
    numbered = materialize(
        with_tiebreaker(
            fingerprinted.join(hot_keys, fingerprint_col, "left_semi"),
            F.monotonically_increasing_id(),
        )
    )
    keyed = with_tiebreaker(
        fingerprinted.join(hot_keys, fingerprint_col, "left_anti"), F.lit(0)
    ).unionByName(numbered)
    return keyed, materialize(keyed.select(point_col, tiebreak_col, size))


@dataclass(frozen=True)
class _Cuts:
    """Value ranges of roughly equal weight, with their exact row counts. Equal values fall in the same range."""

    value: Column
    lowest: Column
    sizes: list[int]

    @classmethod
    def of(cls, df: DataFrame, value: Column, weight: Column, n_ranges: int) -> "_Cuts":
        counts = df.groupBy(value.alias("value")).agg(
            F.count("*").alias("count"), F.sum(weight).alias("weight")
        )
        counts = with_running_total(counts, ["value"], "weight", "through")
        (total_weight,) = counts.agg(F.sum("weight")).first()
        range_index = _bucket_index(
            F.col("through") - F.col("weight"), n_ranges, total_weight or 1
        )
        range_stats = sorted(
            counts.groupBy(range_index)
            .agg(F.to_json(F.array(F.min("value"))), F.sum("count"))
            .collect()
        )
        lower_bounds = nested_literal(
            [json.loads(low)[0] for _, low, _ in range_stats],
            f"array<{dict(counts.dtypes)['value']}>",
        )
        return cls(value, lower_bounds, [size for *_, size in range_stats])

    def locate(self) -> Column:
        return binary_search_floor(self.lowest, len(self.sizes), self.value)

    def rows_before(self, range_index: Column) -> Column:
        return nested_literal(list(accumulate(self.sizes, initial=0)), "array<bigint>")[
            range_index
        ]


def _bucket_index(position: Column, n_buckets: int, total: int) -> Column:
    """Return the bucket of ``position`` when ``total`` positions are split into ``n_buckets`` equal-width buckets."""
    return F.call_function(
        "div", position.cast("decimal(19)") * n_buckets, F.lit(total)
    )
