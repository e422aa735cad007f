"""Cluster player-seasons into archetypes with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.models.inputs import build_assembler, repartition_deterministically
from rimcast.runtime import materialize
from rimcast.schemas import PLAYER_SEASON

# Clustering has converged once at most this fraction of rows is closer to another cluster's mean.
MAX_REASSIGNED_FRACTION = 0.005

# A squared distance to the centroid below this threshold is treated as floating-point error.
_SQUARED_DISTANCE_TOLERANCE = 1e-24

Centroids = list[list[float]]


def cluster_archetypes(
    standardized: DataFrame, feature_cols: Sequence[str], n_clusters: int, seed: int
) -> DataFrame:
    """Return each player-season's ``archetype`` and its ``distance`` from that cluster's mean.

    Archetypes are numbered from 1 in descending order of their mean on the first feature.
    """
    n_rows = standardized.count()
    points = materialize(
        repartition_deterministically(
            standardized.select(*PLAYER_SEASON, *feature_cols), n_rows
        )
    )
    if n_rows == 0:
        return points.selectExpr(
            *PLAYER_SEASON, "int(NULL) AS archetype", "double(NULL) AS distance"
        )
    kmeans = KMeans(k=n_clusters, seed=seed, tol=0.01, maxIter=50).fit(
        build_assembler(feature_cols).transform(points)
    )
    centroids, means = _refine_centroids(
        points,
        n_rows,
        feature_cols,
        [list(centroid) for centroid in kmeans.clusterCenters()],
        n_clusters,
    )

    ranking = sorted(
        range(len(means)), key=lambda cluster: means[cluster], reverse=True
    )
    return points.withColumn(
        "group", _nearest_centroid(feature_cols, centroids)["group"]
    ).select(
        *PLAYER_SEASON,
        F.array_position(F.lit(ranking), F.col("group")).cast("int").alias("archetype"),
        F.expr(
            f"sqrt(array({', '.join(_squared_distance_sql(feature_cols, mean) for mean in means)})[group]) AS distance"
        ),
    )


def _refine_centroids(
    points: DataFrame,
    n_rows: int,
    feature_cols: Sequence[str],
    centroids: Centroids,
    n_clusters: int,
) -> tuple[Centroids, Centroids]:
    """Refine the centroids until they converge with no empty clusters, and return them with the cluster means.

    Spark ML tests convergence by centroid movement, and may return fewer clusters than requested.
    """
    while True:
        nearest = _nearest_centroid(feature_cols, centroids)
        means = [
            mean
            for _, *mean in sorted(
                points.groupBy(nearest["group"]).avg(*feature_cols).collect()
            )
        ]
        if len(means) < n_clusters:
            sq_dist = _nearest_centroid(feature_cols, means)["gap"]
            farthest = (
                points.filter(sq_dist > _SQUARED_DISTANCE_TOLERANCE)
                .orderBy(sq_dist.desc(), *feature_cols)
                .select(*feature_cols)
                .first()
            )
            if farthest:
                centroids = [*means, list(farthest)]
                continue
        n_reassigned = points.filter(
            nearest["group"] != _nearest_centroid(feature_cols, means)["group"]
        ).count()
        if (
            len(means) == len(centroids)
            and n_reassigned <= MAX_REASSIGNED_FRACTION * n_rows
        ):
            return centroids, means
        centroids = means


def _nearest_centroid(feature_cols: Sequence[str], centroids: Centroids) -> Column:
    """Return a struct of the squared distance to the nearest centroid (``gap``) and its index (``group``)."""
    candidates = (
        f"({_squared_distance_sql(feature_cols, centroid)} AS gap, {cluster} AS group)"
        for cluster, centroid in enumerate(centroids)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _squared_distance_sql(
    feature_cols: Sequence[str], centroid: Sequence[float]
) -> str:
    return " + ".join(
        f"pow({name} - {value:.17e}, 2)" for name, value in zip(feature_cols, centroid)
    )
