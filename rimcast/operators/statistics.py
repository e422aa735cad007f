"""Z-scores, correlations and exact medians for groups of any size."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.operators.numbering import rank_within_groups
from rimcast.runtime import broadcast_summary

# A standard deviation this small relative to the mean is floating-point noise on a constant column.
_NOISE_TOLERANCE = 1e-13

# Approximate quantiles have a relative rank error of up to 1 / _QUANTILE_ACCURACY; the bracket allows four times that.
_QUANTILE_ACCURACY = 2000
_MEDIAN_BRACKET = (0.5 - 4 / _QUANTILE_ACCURACY, 0.5 + 4 / _QUANTILE_ACCURACY)


def z_score_names(columns: Sequence[str]) -> list[str]:
    return [f"z_{name}" for name in columns]


def standardize(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Add ``z_<column>``: the per-group z-score using the population standard deviation, or 0 if constant.

    ``df`` is read twice, so it should be checkpointed.
    """
    moments = [
        F.expr(f"{stat}({name}) AS {stat}_{name}")
        for name in columns
        for stat in ("avg", "stddev_pop")
    ]
    joined = df.join(broadcast_summary(df.groupBy(by).agg(*moments)), by)
    z_scores = [f"""coalesce(
            ({name} - avg_{name}) / IF(stddev_pop_{name} > {_NOISE_TOLERANCE} * abs(avg_{name}), stddev_pop_{name}, NULL), 0
        ) AS {z_name}""" for name, z_name in zip(columns, z_score_names(columns))]
    return joined.selectExpr(*df.columns, *z_scores)


def product_sums(columns: Sequence[str]) -> Column:
    """Return an aggregate of the summed pairwise column products: the Gram matrix's upper triangle, row by row."""
    sums = ", ".join(
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(columns, 2)
    )
    return F.expr(f"array({sums})")


def compute_correlations(standardized: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair. The rows must have been standardized as one group."""
    pair_index = {
        pair: index
        for index, pair in enumerate(combinations_with_replacement(columns, 2))
    }
    pairs = ", ".join(
        f"('{left}', '{right}', {pair_index[left, right]}, {pair_index[left, left]}, {pair_index[right, right]})"
        for left, right in combinations(columns, 2)
    )
    totals = standardized.agg(
        F.count("*").alias("n_rows"), product_sums(z_score_names(columns)).alias("sums")
    )
    feature_pairs = totals.selectExpr(
        "*", f"inline(array({pairs})) AS (feature_a, feature_b, ab, aa, bb)"
    )
    pearson = F.expr("try_divide(sums[ab], sqrt(sums[aa] * sums[bb]))")
    clamped = F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
    return feature_pairs.select(
        "feature_a", "feature_b", "n_rows", clamped.alias("pearson")
    )


def describe(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, population standard deviation, min, max and exact median of the non-null column ``value``.

    Approximate quantiles first bracket each group's median. Clamping values to that bracket preserves the
    median and leaves few distinct values to rank. ``df`` is read twice.
    """
    summary = broadcast_summary(
        df.groupBy(*group_cols).agg(
            F.count("*").alias("n_rows"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("sd_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.percentile_approx("value", _MEDIAN_BRACKET, _QUANTILE_ACCURACY).alias(
                "bracket"
            ),
        )
    )
    clamped = df.join(summary, list(group_cols)).withColumn(
        "value", F.expr("least(greatest(value, bracket[0]), bracket[1])")
    )
    ranked = rank_within_groups(
        clamped.groupBy(*group_cols, "value").count(),
        group_cols,
        ["value"],
        "last_rank",
        weight="count",
    )
    # With an even count the two middle ranks may fall on two different values.
    has_median_rank = (
        "last_rank >= (n_rows + 1) DIV 2 AND last_rank - count <= n_rows DIV 2"
    )
    leading_cols = [*group_cols, "n_rows", "mean_value", "sd_value", "min_value"]
    middle_values = (
        ranked.join(summary, list(group_cols))
        .filter(has_median_rank)
        .groupBy(*leading_cols, "max_value")
    )
    return middle_values.agg(F.avg("value").alias("median_value")).select(
        *leading_cols, "median_value", "max_value"
    )
