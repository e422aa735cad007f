"""Jobs that persist a stage's output for downstream stages, or resume from persisted output."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast import schemas
from rimcast.models.forest import SelectionForest
from rimcast.operators.labels import LABEL_KEY
from rimcast.operators.relational import (
    with_derived_columns,
    flag_matches,
    union_by_name,
)
from rimcast.plans.exchange import load_league_from_csv
from rimcast.plans.features import feature_table, training_table
from rimcast.plans.forecasts import stored_forest
from rimcast.plans.games import clean_game_logs
from rimcast.plans.ingest import SEASON_ROW_COLUMNS
from rimcast.plans.labels import selection_labels
from rimcast.plans.league import League
from rimcast.plans.ratings import player_ratings
from rimcast.runtime import materialize, resolve_output_dir, run_concurrently
from rimcast.schemas import PLAYER_SEASON
from rimcast.settings import DEFAULTS, Settings, StoredStages
from rimcast.sources import deliveries, exports
from rimcast.sources.loaders import publish_raw_tables
from rimcast.sources.tables import read_table, table_path

# Optional input columns that are passed through to the output when present.
_DESCRIPTIVE_COLUMNS = {"player_name": "string", "pts": "bigint", "selected": "int"}


def raw_table_handover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the season payloads as raw tables for downstream stages, and clean the game logs.

    Writes to ``handover`` in the output directory. Returns the union of the three tables, with ``cleaned``
    flagging the rows retained in the cleaned game logs.
    """
    handover_dir = f"{resolve_output_dir(spark, output_dir)}/handover"
    published = publish_raw_tables(
        read_table(spark, data_dir, schemas.SEASON_PAYLOADS),
        settings.seasons,
        handover_dir,
    )
    cleaned_games = clean_game_logs(spark, handover_dir, handover_dir, settings)
    logs_name = schemas.GAME_LOGS.name
    published[logs_name] = flag_matches(
        published[logs_name], cleaned_games, ["row_ord"], "cleaned"
    )
    combined = union_by_name(
        df.withColumn("table_name", F.lit(name)) for name, df in published.items()
    )
    return combined.select(
        "table_name", "payload_id", "row_pos", "row_ord", *SEASON_ROW_COLUMNS, "cleaned"
    )


def label_stored_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the training table from ``feature_table.csv`` and ``selections.csv`` alone.

    Both are looked for in the data folder, unless the stored stages name other places.
    """
    stages = StoredStages(
        feature_table=settings.stored.feature_table or f"{data_dir}/feature_table.csv",
        selections=settings.stored.selections or f"{data_dir}/selections.csv",
    )
    return training_table(spark, data_dir, output_dir, replace(settings, stored=stages))


def relabel_stored_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Relabel stored features with the selections from the roster pages, and report the label changes.

    If no stored feature table is configured, one is built first, with each stage reading the previous one's output.
    """
    out_dir = resolve_output_dir(spark, output_dir)

    def ensure_feature_table() -> str:
        if settings.stored.feature_table:
            return settings.stored.feature_table
        clean_game_logs(spark, data_dir, out_dir, settings)
        stage_settings = settings.starting_from(
            cleaned_games=table_path(out_dir, schemas.CLEANED_GAME_LOGS)
        )
        player_ratings(spark, data_dir, out_dir, stage_settings)
        feature_table(
            spark,
            data_dir,
            out_dir,
            stage_settings.starting_from(ratings=f"{out_dir}/player_ratings.csv"),
        )
        return f"{out_dir}/feature_table.csv"

    features_path, _ = run_concurrently(
        [
            ensure_feature_table,
            partial(selection_labels, spark, data_dir, out_dir, settings),
        ]
    )
    relabel_settings = replace(
        settings, stored=StoredStages(feature_table=features_path)
    )
    training = label_stored_features(spark, out_dir, out_dir, relabel_settings)
    flagged = flag_matches(
        training,
        League(spark, data_dir, settings)[schemas.SELECTIONS],
        LABEL_KEY,
        "was_selected",
    )
    change_expr = "CASE selected - old_selected WHEN 1 THEN 'gained' WHEN -1 THEN 'lost' ELSE 'same' END"
    return with_derived_columns(
        flagged, {"old_selected": "int(was_selected)", "label_change": change_expr}
    ).drop("was_selected")


def score_csv_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: str = "selection_forest",
) -> DataFrame:
    """Score the CSV table of player-seasons at ``data_dir`` with a saved forest model, without retraining.

    The key columns and the model's features are required and matched by header in any order; the label is
    optional. The predictions are written as CSV.
    """
    model = SelectionForest.load(forest)
    required = {"player_id": "bigint", "season": "string"} | dict.fromkeys(
        model.features, "double"
    )
    optional = _DESCRIPTIVE_COLUMNS.keys() - required.keys()
    input_df = exports.read_csv(
        spark, data_dir, _DESCRIPTIVE_COLUMNS | required, optional=optional, strict=True
    )
    descriptive_cols = [
        F.col(name).try_cast(dtype).alias(name)
        for name, dtype in _DESCRIPTIVE_COLUMNS.items()
    ]
    scored = materialize(
        model.score(input_df).select(
            *PLAYER_SEASON, *descriptive_cols, "probability", "predicted"
        )
    )
    exports.write_csv(
        scored, f"{resolve_output_dir(spark, output_dir)}/supplied_predictions.csv"
    )
    return scored


def score_supplied_seasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the holdout season and the unlabelled players in the delivered CSV files with the same saved model."""
    out_dir = resolve_output_dir(spark, output_dir)
    input_paths = {
        "holdout": f"{out_dir}/season_to_predict.csv",
        "delivered": f"{out_dir}/delivered_features.csv",
    }

    def train() -> str:
        return stored_forest(
            training_table(spark, data_dir, out_dir, settings), out_dir, settings
        )

    def write_delivered_features() -> None:
        deliveries.unpack_texts(
            read_table(spark, data_dir, schemas.CSV_FILES), f"{out_dir}/delivered"
        )
        league = load_league_from_csv(
            spark,
            f"{out_dir}/delivered",
            out_dir,
            replace(settings, stored=StoredStages()),
        )
        exports.write_csv(league.model_features, input_paths["delivered"])

    def score(source: str) -> DataFrame:
        scored = score_csv_table(
            spark, input_paths[source], f"{out_dir}/scored_{source}", model_path
        )
        return scored.select(F.lit(source).alias("source"), "*").drop("selected")

    model_path, _ = run_concurrently([train, write_delivered_features])
    return union_by_name(
        run_concurrently(partial(score, source) for source in input_paths)
    )
