"""Decompose a saved forest's predicted probability for a player into feature contributions.

A node's value is the fraction of its training rows labelled as selected. Along a player's decision path
through a tree, the change in that value at each split is attributed to the split feature.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.models.forest import SelectionForest
from rimcast.models.trees import Trees

_PATHS_PER_BATCH = 1_000_000


def explain(forest_path: str, df: DataFrame) -> DataFrame:
    """Return one row per training-table row and feature, with its ``contribution`` and rank by magnitude (``place``).

    An input row's contributions and the ``base_rate`` sum to its ``probability``.
    """
    spark = df.sparkSession
    forest = SelectionForest.load(forest_path)
    trees = forest.trees
    broadcast_trees = spark.sparkContext.broadcast(tuple(trees))
    n_features = len(forest.features)

    @F.arrow_udf("array<double>")
    def compute_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_trees = Trees(*broadcast_trees.value)
        for batch in batches:
            inputs = batch.flatten().to_numpy().reshape(-1, n_features)
            chunks = np.array_split(
                inputs, len(inputs) * len(local_trees.roots) // _PATHS_PER_BATCH + 1
            )
            yield pa.array(
                list(np.concatenate([local_trees.credits(chunk) for chunk in chunks])),
                pa.list_(pa.float64()),
            )

    feature_values = F.array(
        *(F.expr(f"coalesce(double({name}), 0)") for name in forest.features)
    )
    entries = F.transform(
        "credits",
        lambda contribution, index: F.struct(
            (-F.abs(contribution)).alias("size"),
            index.alias("number"),
            F.lit(list(forest.features))[index].alias("feature"),
            feature_values[index].alias("feature_value"),
            contribution.alias("contribution"),
        ),
    )
    scored = forest.score(df).withColumn(
        "credits", compute_contributions(feature_values.cast("array<float>"))
    )
    return scored.select(
        "*", F.posexplode(F.sort_array(entries)).alias("rank", "entry")
    ).select(
        *df.columns,
        "entry.feature",
        "entry.feature_value",
        "entry.contribution",
        F.lit(trees.value[trees.roots].mean() if forest.has_trees else 0.0).alias(
            "base_rate"
        ),
        "probability",
        (F.col("rank") + 1).alias("place"),
    )
