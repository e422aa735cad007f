"""Relational helpers that tolerate skewed keys."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOOM_FILTER_MAX_WORDS = 1 << 20


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_by`` and appending any ``extra_aggs``.

    Nulls sort lowest. Partial aggregation reduces the duplicates of a hot key before the shuffle.
    """
    return _deduplicate_by_key(df, keys, order_by, extra_aggs, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Like ``first_per_key``, but keep the row with the highest ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, extra_aggs, F.max)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
    agg_func: Callable,
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *value_cols)).alias("_row"), *extra_aggs
    )
    original_cols = [
        f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns
    ]
    return deduplicated.selectExpr(
        *original_cols, *deduplicated.columns[len(keys) + 1 :]
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    Spark limits every input partition to ``k`` rows per group before the shuffle, as long as ``k``
    does not exceed ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_preferring_left(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``keys``, keeping the left column when both sides have one with the same name."""
    shared_cols = [
        name for name in right.columns if name in left.columns and name not in keys
    ]
    return left.join(right.drop(*shared_cols), list(keys))


def join_with_isolated_shuffle(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join so that AQE can split skewed partitions, even if adjacent operations use the same keys.

    Skew join optimization applies only when the join's shuffle is not shared. Joining on a key struct ensures that.
    """
    keyed_right = (
        right.dropna(subset=keys).withColumn("_keys", F.struct(*keys)).drop(*keys)
    )
    return left.join(keyed_right, F.struct(*keys) == F.col("_keys")).drop("_keys")


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column for whether each row's key exists in ``lookup_df``. No rows are added or dropped."""
    # Join on a key struct to allow skew join optimization, as in join_with_isolated_shuffle.
    lookup_keys = (
        lookup_df.select(*keys)
        .dropna()
        .distinct()
        .select(F.struct(*keys).alias(flag_col))
    )
    return df.join(lookup_keys, F.struct(*keys) == F.col(flag_col), "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def apply_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose key may be in ``lookup_df``, or the rest with ``left_anti``, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of at most 67 million bits, so false positives rise with the key count.
    """
    dtypes = dict(df.dtypes)
    hash_expr = (
        f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtypes[key]})' for key in keys)})"
    )
    word_index = F.expr(f"pmod({hash_expr}, {_BLOOM_FILTER_MAX_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        how,
    )


def with_derived_columns(df: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Add one column per SQL formula. A formula may reference columns defined before it."""
    return df.selectExpr(
        "*", *(f"{formula} AS `{name}`" for name, formula in formulas.items())
    )


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that later filters do not re-evaluate ``expr``."""
    return df.withColumn(output_col, F.explode(F.array(expr)))


def isin_null_safe(column: str, values: Collection[str | None]) -> Column:
    """Like ``isin``, but None in ``values`` matches null."""
    is_match = F.col(column).isin(
        sorted(value for value in values if value is not None)
    )
    return is_match | F.isnull(column) if None in values else is_match
