"""Jobs that build and profile the model's features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rimcast import schemas
from rimcast.models import evaluation
from rimcast.models.inputs import fill_null_features, is_held_out, with_split
from rimcast.operators import drift, labels, statistics
from rimcast.plans.league import League
from rimcast.runtime import resolve_output_dir, run_concurrently
from rimcast.schemas import PLAYER_SEASON
from rimcast.settings import DEFAULTS, RATING_FEATURES, Settings
from rimcast.sources.exports import write_csv
from rimcast.sources.stored import StoredTable


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join the totals, mean rates and ratings for each rated player-season, and write them as CSV."""
    features_df = League(spark, data_dir, settings).features
    write_csv(features_df, f"{resolve_output_dir(spark, output_dir)}/feature_table.csv")
    return features_df


def defensive_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the feature table with per-possession defensive metrics and each team's points allowed.

    Returns the keys and the added columns. Models use any of these columns listed in their configured features.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/defensive_features.parquet"
    stored_df = StoredTable.write(
        League(spark, data_dir, settings).defensive_features, path
    )
    return stored_df.select(*PLAYER_SEASON, "team_id", *schemas.DEFENSE_COLUMNS)


def training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label the feature table by exact name and year. Write it as CSV, with a separate CSV for the target season."""
    folder = resolve_output_dir(spark, output_dir)
    training_df = League(spark, data_dir, settings).model_rows
    run_concurrently(
        [
            partial(write_csv, training_df, f"{folder}/training_table.csv"),
            partial(
                write_csv,
                training_df.filter(is_held_out(settings.model)),
                f"{folder}/season_to_predict.csv",
            ),
        ]
    )
    return training_df


def training_table_folded_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a training table labelled by normalized name to reduce label errors, and return its keys and labels.

    Players who share a name are all retained, and years with no selections are excluded.
    """
    league = League(spark, data_dir, settings)
    labelled_df = labels.label_by_name_key(
        league.features, league[schemas.SELECTIONS], league.aliases
    )
    stored_df = StoredTable.write(
        labelled_df,
        f"{resolve_output_dir(spark, output_dir)}/training_table_folded_names.parquet",
    )
    return stored_df.select(
        *PLAYER_SEASON, "season_year", "player_name", "name_key", "selected"
    )


def feature_vectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the exact model input: the features with nulls imputed, the label and the holdout flag."""
    return _build_feature_vectors(League(spark, data_dir, settings).training, settings)


def train_test_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Hold out the target season, and split the remaining player-seasons into training and test sets."""
    league = League(spark, data_dir, settings)
    names_df = league.rated_players.select(*PLAYER_SEASON, "player_name")
    split_df = with_split(
        labels.label_by_name(names_df, league[schemas.SELECTIONS]), settings.model
    )
    return split_df.select(*PLAYER_SEASON, "selected", "split_name")


def standardized_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert each feature to a z-score within its season so that eras are comparable."""
    z_score_columns = statistics.z_score_names(settings.model.features)
    return League(spark, data_dir, settings).standardized.select(
        *PLAYER_SEASON, *z_score_columns
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations among the features and the selection label over all historical seasons."""
    historical_df = _build_feature_vectors(
        League(spark, data_dir, settings).model_rows, settings
    ).filter("NOT held_out")
    columns = [*settings.model.features, "selected"]
    return statistics.compute_correlations(
        statistics.standardize(historical_df, columns, by="held_out"), columns
    )


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each feature's distribution drift in the target season, as a check before reusing a saved model."""
    vectors_df = _build_feature_vectors(
        League(spark, data_dir, settings).model_rows, settings
    )
    return drift.compute_distribution_drift(
        vectors_df, settings.model.features, "held_out"
    )


def selection_feature_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute summary statistics for each feature, grouped by holdout flag and selection label."""
    vectors_df = _build_feature_vectors(
        League(spark, data_dir, settings).model_rows, settings
    )
    unpivoted_df = vectors_df.unpivot(
        ["held_out", "selected"], list(settings.model.features), "feature", "value"
    )
    return statistics.describe(unpivoted_df, ["held_out", "selected", "feature"])


def rule_baseline_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rules: tuple[str, ...] = ("pts", "per", "ws"),
) -> DataFrame:
    """Evaluate how well ranking by a single statistic predicts selections, as a baseline for the models."""
    training_df = League(spark, data_dir, settings).labelled(
        *(name for name in rules if name not in RATING_FEATURES)
    )
    return evaluation.rule_baselines(training_df, rules)


def _build_feature_vectors(training_df: DataFrame, settings: Settings) -> DataFrame:
    features = settings.model.features
    imputed_df = fill_null_features(training_df, features).withColumn(
        "held_out", is_held_out(settings.model)
    )
    return imputed_df.selectExpr(
        *PLAYER_SEASON, *features, "n_filled", "selected", "held_out"
    )
