"""Jobs that build the game list and aggregate box scores by season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast import schemas
from rimcast.operators import games, impact, pace, rates, sketches
from rimcast.plans.league import League
from rimcast.runtime import resolve_output_dir
from rimcast.settings import DEFAULTS, Settings
from rimcast.sources import tables
from rimcast.sources.stored import StoredTable


def clean_game_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the cleaned game logs: one row per game before the all-star break, with zero-padded IDs."""
    logs = tables.read_table(
        spark, data_dir, schemas.GAME_LOGS, schemas.CLEANED_GAME_LOGS.columns
    )
    tables.raise_on_violations([tables.find_null_keys(logs, schemas.GAME_LOGS)])
    path = tables.table_path(
        resolve_output_dir(spark, output_dir), schemas.CLEANED_GAME_LOGS
    )
    return StoredTable.write(games.clean_games(logs, settings.window), path)


def pending_games(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the games whose box scores are not yet loaded, with the number of fetch attempts for each."""
    league = League(spark, data_dir, settings)
    pending = games.find_unloaded_games(
        league.game_list,
        league[schemas.PLAYER_BOX_SCORES],
        league[schemas.TEAM_BOX_SCORES],
    )
    box_payloads = games.with_padded_ids(league[schemas.BOX_PAYLOADS])
    attempts = box_payloads.groupBy("game_id").agg(F.count("*").alias("attempts"))
    with_attempts = pending.join(attempts, "game_id", "left").fillna({"attempts": 0})
    return with_attempts.select(
        "game_id", "season", "game_date", "needs_players", "needs_teams", "attempts"
    )


def team_season_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average each team's pace and offensive rebound percentage per season, over its games in the cleaned logs."""
    league = League(spark, data_dir, settings)
    return rates.team_rates(
        league[schemas.TEAM_BOX_SCORES], league[schemas.CLEANED_GAME_LOGS]
    )


def player_season_sums(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum each player's possessions and pace per season. Players missing from the result are not rated."""
    league = League(spark, data_dir, settings)
    return rates.compute_player_sums(
        league[schemas.PLAYER_BOX_SCORES], league[schemas.CLEANED_GAME_LOGS]
    )


def player_season_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average each player's true shooting, usage and impact per season, sorted by season and player."""
    return League(spark, data_dir, settings).player_rates.orderBy("season", "player_id")


def opponent_adjusted_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pace at which each team would play against an average opponent."""
    league = League(spark, data_dir)
    return pace.compute_adjusted_pace(
        league[schemas.TEAM_BOX_SCORES], games.game_seasons(league[schemas.GAME_LOGS])
    )


def player_adjusted_impact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    penalty: float = impact.RIDGE_PENALTY,
) -> DataFrame:
    """Rate each player's offense and defense from game scores, controlling for teammates and opponents.

    Both are points per 100 possessions, so a lower ``adj_defense`` is better. A higher ridge ``penalty`` shrinks
    the ratings of players with few games further towards the league average.
    """
    league = League(spark, data_dir, settings)
    box_scores = league[schemas.PLAYER_BOX_SCORES]
    logs = league[schemas.GAME_LOGS]
    return impact.compute_adjusted_impact(box_scores, logs, league.game_list, penalty)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of single-game rates per season, as a baseline for outlier detection."""
    league = League(spark, data_dir)
    return sketches.estimate_rate_quantiles(
        league[schemas.PLAYER_BOX_SCORES], league.game_seasons
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player and game counts in the box scores, per team, per season and overall."""
    league = League(spark, data_dir)
    return sketches.estimate_distinct_counts(
        league[schemas.PLAYER_BOX_SCORES], league.game_seasons
    )
