"""Data quality jobs that report missing or invalid input data and its downstream impact."""

from pyspark.sql import DataFrame, SparkSession

from rimcast import schemas
from rimcast.operators import quality
from rimcast.operators.relational import union_by_name
from rimcast.plans.league import League
from rimcast.runtime import materialize
from rimcast.schemas import PLAYER_SEASON
from rimcast.settings import DEFAULTS, Settings
from rimcast.sources.tables import read_table


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the totals and box score rows that fail each check for missing, invalid or duplicate values."""
    league = League(spark, data_dir)
    checks = (
        (quality.check_totals, schemas.PLAYER_TOTALS),
        (quality.check_totals, schemas.TEAM_TOTALS),
        (quality.check_box_scores, schemas.PLAYER_BOX_SCORES),
        (quality.check_box_scores, schemas.TEAM_BOX_SCORES),
    )
    results_df = union_by_name(check(league[table], table) for check, table in checks)
    return results_df.select("table_name", "check_name", "n_rows", "n_failed")


def game_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List games with inconsistent or incomplete log rows, which deduplication would otherwise hide."""
    return quality.find_game_log_anomalies(
        read_table(spark, data_dir, schemas.GAME_LOGS)
    )


def box_score_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Account for all stored box scores: the share that reaches the season averages, and where the rest is lost."""
    league = League(spark, data_dir)
    box_scores_by_target = {
        "player": league[schemas.PLAYER_BOX_SCORES],
        "team": league[schemas.TEAM_BOX_SCORES],
    }
    return quality.count_box_score_outcomes(
        box_scores_by_target, league[schemas.GAME_LOGS], settings.window
    )


def rating_exclusions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the player-seasons missing PER, win shares or both, with the reason."""
    league = League(spark, data_dir, settings)
    box_score_keys_df = materialize(league.player_rates.select(PLAYER_SEASON))
    ratings_df = league.rated_among(box_score_keys_df, *PLAYER_SEASON)
    players_df = league[schemas.PLAYER_TOTALS]
    teams_df = league[schemas.TEAM_TOTALS]
    return quality.find_unrated_players(
        players_df, box_score_keys_df, teams_df, league.team_rates, ratings_df
    )


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile team totals against summed player totals to detect trades, missing data and unit mismatches."""
    league = League(spark, data_dir)
    return quality.reconcile_totals(
        league[schemas.PLAYER_TOTALS], league[schemas.TEAM_TOTALS]
    )


def season_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every expected season with the number of games, players and labels collected for it."""
    league = League(spark, data_dir)
    input_dfs = (
        league[schemas.GAME_LOGS],
        league[schemas.PLAYER_TOTALS],
        league[schemas.SELECTIONS],
    )
    return quality.build_collection_calendar(
        *input_dfs, settings.seasons, settings.labels
    )
