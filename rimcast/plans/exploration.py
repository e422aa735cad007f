"""Exploratory jobs that analyze playing style with PCA, clustering and similarity search."""

from pyspark.sql import DataFrame, SparkSession

from rimcast import schemas
from rimcast.models import comparisons, components
from rimcast.models.archetypes import cluster_archetypes
from rimcast.operators.statistics import z_score_names
from rimcast.plans.forecasts import fit_on_split
from rimcast.plans.league import League
from rimcast.runtime import materialize, resolve_output_dir
from rimcast.settings import DEFAULTS, Settings
from rimcast.sources.exports import write_csv


def pca_projection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Project the target season's players onto the first two principal components.

    Writes the loadings and explained variance ratios of both components as CSV.
    """
    league = _load_target_season(spark, data_dir, settings)
    pca_df = _fit_pca(league)
    loadings_df = components.get_loadings(pca_df, settings.model.features)
    write_csv(
        loadings_df, f"{resolve_output_dir(spark, output_dir)}/principal_components.csv"
    )
    return _project_players(league, pca_df)


def pca_variance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the variance explained by the target season's first two principal components."""
    pca_df = _fit_pca(_load_target_season(spark, data_dir, settings))
    return components.get_explained_variance(pca_df).select(
        "component", "n_rows", "eigenvalue", "variance_share"
    )


def pca_loadings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the features by their loading on each principal component of the target season, to help interpret it."""
    pca_df = _fit_pca(_load_target_season(spark, data_dir, settings))
    return components.get_loadings(pca_df, settings.model.features).select(
        "component", "feature", "loading", "place"
    )


def pca_by_season(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit PCA for each season to track how the loadings change over time."""
    features = settings.model.features
    pca_df = components.fit_all_seasons(
        League(spark, data_dir, settings).standardized, features
    )
    return components.get_loadings(
        pca_df.filter(f"n_rows > {len(components.COMPONENTS)}"), features
    ).drop("place")


def pca_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return PCA coordinates for plotting selected players, unselected players and each manually curated cohort."""
    league = _load_target_season(spark, data_dir, settings)
    return comparisons.build_cohorts(
        _project_players(league, _fit_pca(league)), league[schemas.COHORT_PICKS]
    )


def pca_contested_selections(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    neighbours: int = 10,
) -> DataFrame:
    """Find players whose selection label disagrees with their nearest neighbours in PCA space."""
    league = _load_target_season(spark, data_dir, settings)
    return comparisons.find_contested_labels(
        materialize(_project_players(league, _fit_pca(league))), neighbours
    )


def pca_prediction_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project the players misclassified by the random forest into PCA space for error analysis."""
    league = League(spark, data_dir, settings)
    features = settings.model.features
    forest, _ = fit_on_split(league.model_rows, settings.model, settings.stored.forest)
    projected_df = components.project(league.standardized, _fit_pca(league), features)
    error_expr = "IF(selected = 1, 'missed', 'not_selected') AS error"
    misclassified_df = forest.score(projected_df).filter("selected != predicted")
    return misclassified_df.selectExpr(
        "player_id", "player_name", error_expr, "probability", *components.COMPONENTS
    )


def player_archetypes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, groups: int = 5
) -> DataFrame:
    """Cluster all player-seasons into archetypes, numbered from highest to lowest scoring."""
    standardized_df = League(spark, data_dir, settings).standardized
    return cluster_archetypes(
        standardized_df,
        z_score_names(settings.model.features),
        groups,
        settings.model.seed,
    )


def similar_players(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, matches: int = 5
) -> DataFrame:
    """Find the most similar historical player-seasons for each target-season player, with their selection labels."""
    standardized_df = League(spark, data_dir, settings).standardized
    model_settings = settings.model
    return comparisons.find_similar_seasons(
        standardized_df,
        z_score_names(model_settings.features),
        model_settings.target_season,
        matches,
    )


def _load_target_season(
    spark: SparkSession, data_dir: str, settings: Settings
) -> League:
    return League(spark, data_dir, settings).limited_to([settings.model.target_season])


def _fit_pca(league: League) -> DataFrame:
    model_settings = league.settings.model
    return components.fit_season(
        league.standardized, model_settings.features, model_settings.target_season
    )


def _project_players(league: League, pca_df: DataFrame) -> DataFrame:
    projected_df = components.project(
        league.standardized, pca_df, league.settings.model.features
    )
    return projected_df.select(
        "player_id", "player_name", "selected", *components.COMPONENTS
    )
