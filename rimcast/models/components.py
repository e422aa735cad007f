"""Principal component analysis (PCA) of the standardized features, fitted separately for each season.

Spark aggregates each season, regardless of size, into the product sums needed for its covariance matrix.
Only that small matrix is passed to NumPy.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimcast.operators.statistics import product_sums, z_score_names
from rimcast.runtime import broadcast_summary

COMPONENTS = ("pc1", "pc2")

# Weights that are equal when rounded to this many decimals are tied. Ties are broken by feature order.
_TIE_DECIMALS = 12

_COMPONENTS_SCHEMA = "array<struct<component: int, eigenvalue: double, total_variance: double, weights: array<double>>>"


def fit_all_seasons(standardized: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit PCA and return one row per season with ``n_rows`` and the top ``components`` (variances and unit vectors).

    Each component's sign is chosen so that its largest-magnitude weight is positive.
    """

    def compute_components(sums: pd.Series, n_rows: pd.Series) -> pd.Series:
        return pd.Series(
            [
                _compute_top_components(triangle / n, len(features))
                for triangle, n in zip(sums, n_rows)
            ]
        )

    components = F.pandas_udf(compute_components, _COMPONENTS_SCHEMA)("sums", "n_rows")
    return _aggregate_product_sums(standardized, features).select(
        "season", "n_rows", components.alias("components")
    )


def fit_season(
    standardized: DataFrame, features: Sequence[str], season: str
) -> DataFrame:
    """Fit one season like ``fit_all_seasons``, but on the driver to avoid starting a Python worker for one matrix."""
    sums = (
        _aggregate_product_sums(standardized.where(F.col("season") == season), features)
        .toArrow()
        .to_pylist()
    )
    pca_rows = [
        row
        | {
            "components": _compute_top_components(
                np.divide(row["sums"], row["n_rows"]), len(features)
            )
        }
        for row in sums
    ]
    schema = StructType.fromDDL(
        f"season string, n_rows bigint, components {_COMPONENTS_SCHEMA}"
    )
    return standardized.sparkSession.createDataFrame(
        pa.Table.from_pylist(pca_rows, to_arrow_schema(schema)), schema
    )


def _aggregate_product_sums(
    standardized: DataFrame, features: Sequence[str]
) -> DataFrame:
    sums = product_sums(z_score_names(features)).alias("sums")
    return standardized.groupBy("season").agg(F.count("*").alias("n_rows"), sums)


def _compute_top_components(upper_triangle: np.ndarray, n_features: int) -> list[dict]:
    covariance = np.zeros((n_features, n_features))
    covariance[np.triu_indices(n_features)] = upper_triangle
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    components = []
    for rank in range(1, len(COMPONENTS) + 1):
        weights = eigenvectors[:, -rank]
        largest_weight = weights[np.abs(weights).round(_TIE_DECIMALS).argmax()]
        components.append(
            {
                "component": rank,
                "eigenvalue": max(eigenvalues[-rank], 0.0),
                "total_variance": covariance.trace(),
                "weights": weights * np.sign(largest_weight),
            }
        )
    return components


def get_explained_variance(pca_models: DataFrame) -> DataFrame:
    """Return one row per season and component, with its explained variance ratio."""
    components = pca_models.selectExpr("season", "n_rows", "inline(components)")
    return components.withColumn(
        "variance_share", F.try_divide("eigenvalue", "total_variance")
    )


def get_loadings(pca_models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per season, component and feature, with its ``loading`` and rank by magnitude (``place``)."""
    loadings = get_explained_variance(pca_models).select(
        "*", F.posexplode("weights").alias("position", "loading")
    )
    rank_window = Window.partitionBy("season", "component").orderBy(
        F.round(F.abs("loading"), _TIE_DECIMALS).desc(), "position"
    )
    feature = F.get(F.lit(list(features)), "position").alias("feature")
    rank = F.row_number().over(rank_window).alias("place")
    return loadings.select(
        "season", "component", feature, "loading", rank, "variance_share"
    )


def project(
    standardized: DataFrame, pca_models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``pc1`` and ``pc2`` by projecting each row onto its season's principal components."""
    weight_exprs = [
        f"components[{index}].weights AS {name}_weights"
        for index, name in enumerate(COMPONENTS)
    ]
    season_weights = broadcast_summary(pca_models.selectExpr("season", *weight_exprs))
    score_exprs = [
        " + ".join(
            f"{z_name} * {name}_weights[{index}]"
            for index, z_name in enumerate(z_score_names(features))
        )
        + f" AS {name}"
        for name in COMPONENTS
    ]
    return standardized.join(season_weights, "season").selectExpr(
        *standardized.columns, *score_exprs
    )
