"""Distribution drift between current and historical feature values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.operators.numbering import with_running_totals
from rimcast.operators.trends import TIE_DECIMALS


def compute_distribution_drift(
    df: DataFrame, features: Sequence[str], is_current_col: str
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between current and past rows for each feature.

    Also counts current values outside the past range. The features must have no nulls, and ``df`` is
    scanned twice. Equal values are aggregated before the shuffle, and no single task sorts a whole feature.
    """
    count_aggs = F.count_if(is_current_col).alias("current"), F.count_if(
        ~F.col(is_current_col)
    ).alias("past")
    n_current, n_past = df.agg(*count_aggs).first()
    rounded = F.array(*(F.round(name, TIE_DECIMALS) for name in features))
    values = df.select(is_current_col, F.posexplode(rounded).alias("number", "value"))
    counts = values.groupBy("number", "value").agg(*count_aggs)
    totals = with_running_totals(
        counts,
        ["number", "value"],
        {"current_so_far": "current", "past_so_far": "past"},
    )
    # The running totals span all features, so subtract one full sample size for each preceding feature.
    cum_current = F.col("current_so_far") - F.col("number").cast("long") * n_current
    cum_past = F.col("past_so_far") - F.col("number").cast("long") * n_past
    metrics = (
        totals.filter(F.lit(n_current > 0 and n_past > 0))
        .groupBy("number")
        .agg(
            F.max(F.abs(cum_current / n_current - cum_past / n_past)).alias("distance"),
            F.sum(F.when(cum_past == 0, F.col("current")).otherwise(0)).alias(
                "n_below"
            ),
            F.sum(
                F.when(cum_past - F.col("past") == n_past, F.col("current")).otherwise(
                    0
                )
            ).alias("n_above"),
        )
    )
    sample_sizes = df.sparkSession.range(1).select(
        F.posexplode(F.lit(list(features))).alias("number", "feature"),
        F.lit(n_current).cast("long").alias("n_current"),
        F.lit(n_past).cast("long").alias("n_past"),
    )
    return sample_sizes.join(metrics, "number", "left").drop("number")
