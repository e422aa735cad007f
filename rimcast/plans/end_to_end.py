"""Resumable end-to-end pipeline from raw API responses and saved pages to predictions."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast import schemas
from rimcast.operators import games, labels
from rimcast.plans.forecasts import fit_on_split, write_report
from rimcast.plans.labels import selection_labels
from rimcast.plans.league import League
from rimcast.runtime import materialize, resolve_output_dir, run_concurrently
from rimcast.schemas import PLAYER_SEASON
from rimcast.settings import DEFAULTS, Settings
from rimcast.sources import folders
from rimcast.sources.exports import write_csv
from rimcast.sources.loaders import BoxScoreStore, publish_raw_tables
from rimcast.sources.stored import StoredTable
from rimcast.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run every stage, from raw API responses and saved pages to ratings, labels and predictions.

    Writes tables to ``raw_data``, ``cleaned_data`` and ``final_data`` in the output directory; other jobs
    can use ``raw_data`` as their data directory. Rerunning in the same directory skips completed stages,
    so use a new one for new inputs. Resuming with a different data directory or settings raises an error.
    Returns the training table rows, with predictions for the holdout season.
    """
    pipeline = FullRun(spark, data_dir, resolve_output_dir(spark, output_dir), settings)
    folders.record_or_verify_settings(
        spark,
        f"{pipeline.folder}/_finished",
        folders.qualify_path(spark, data_dir),
        settings,
    )
    for stage in pipeline.stages:
        marker_path = f"{pipeline.folder}/_finished/{stage.__name__}"
        if folders.exists(spark, marker_path):
            log.info("Stage %s is already finished", stage.__name__)
        else:
            log.info("Stage %s starts", stage.__name__)
            stage()
            folders.make_folder(spark, marker_path)
    return pipeline.read_final("predictions")


@dataclass(frozen=True)
class FullRun:
    """The stages of ``full_run``. Each reads only stored tables and is safe to rerun after an interruption."""

    spark: SparkSession
    data_dir: str
    folder: str
    settings: Settings

    @property
    def stages(self) -> tuple[Callable[[], None], ...]:
        return (
            self.ingest_seasons,
            self.clean_games,
            self.load_box_scores,
            self.rate_players,
            self.collect_labels,
            self.label_players,
            self.predict,
        )

    @property
    def raw(self) -> str:
        return f"{self.folder}/raw_data"

    @property
    def final(self) -> str:
        return f"{self.folder}/final_data"

    @cached_property
    def game_list(self) -> StoredTable:
        path = table_path(f"{self.folder}/cleaned_data", schemas.CLEANED_GAME_LOGS)
        return StoredTable(self.spark, path, schemas.CLEANED_GAME_LOGS.columns)

    def read_final(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.final}/{name}.parquet")

    def write_final(self, name: str, rows: DataFrame) -> DataFrame:
        return StoredTable.write(rows, f"{self.final}/{name}.parquet")

    def ingest_seasons(self) -> None:
        responses_df = read_table(self.spark, self.data_dir, schemas.SEASON_PAYLOADS)
        publish_raw_tables(responses_df, self.settings.seasons, self.raw)

    def clean_games(self) -> None:
        game_logs_df = read_table(self.spark, self.raw, schemas.GAME_LOGS)
        self.game_list.overwrite(games.clean_games(game_logs_df, self.settings.window))

    def load_box_scores(self) -> None:
        responses_df = read_table(self.spark, self.data_dir, schemas.BOX_PAYLOADS)
        BoxScoreStore.in_folder(self.spark, self.raw).load(
            self.game_list.read(), responses_df
        )

    def rate_players(self) -> None:
        """Compute ratings and mean rates in one stage, since they share a single pass over the box scores."""
        league = League(
            self.spark,
            self.raw,
            self.settings,
            {schemas.CLEANED_GAME_LOGS.name: self.game_list.read()},
        )
        features_df = self.write_final("feature_table", league.features)
        sorted_df = features_df.orderBy(F.desc_nulls_last("ws"), "season", "player_id")
        write_csv(
            sorted_df.select("player_name", *PLAYER_SEASON, "per", "ws"),
            f"{self.final}/player_ratings.csv",
        )

    def collect_labels(self) -> None:
        selections_df = selection_labels(
            self.spark, self.data_dir, self.final, self.settings
        )
        StoredTable.write(selections_df, table_path(self.raw, schemas.SELECTIONS))

    def label_players(self) -> None:
        selections_df = read_table(self.spark, self.raw, schemas.SELECTIONS)
        self.write_final(
            "training_table",
            labels.label_by_name(self.read_final("feature_table"), selections_df),
        )

    def predict(self) -> None:
        forest, split_df = fit_on_split(
            self.read_final("training_table"), self.settings.model
        )
        columns = (*PLAYER_SEASON, "player_name", "ts_pct", "per", "ws", "selected")
        scored_df = materialize(
            forest.score(split_df).select(
                *columns, "team_abbreviation", "split_name", "predicted"
            )
        )
        is_forecast = (F.col("split_name") == "holdout") & F.lit(forest.has_trees)
        predictions_df = scored_df.select(
            *columns, F.when(is_forecast, F.col("predicted")).alias("predicted")
        )
        run_concurrently(
            [
                partial(self.write_final, "predictions", predictions_df),
                partial(write_report, scored_df, self.final),
            ]
        )
