"""Reporting jobs for rated players and their teams."""

from pyspark.sql import DataFrame, SparkSession

from rimcast import schemas
from rimcast.operators import games, history, trends
from rimcast.plans.league import League
from rimcast.settings import DEFAULTS, FEATURES, Settings


def season_leaders(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    places: int = 10,
    min_minutes: float = 100.0,
) -> DataFrame:
    """Rank each season's top players by every feature and rating, excluding those below the minutes threshold."""
    return trends.rank_season_leaders(
        League(spark, data_dir, settings).features, FEATURES, places, min_minutes
    )


def career_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each player's career: span, teams, points, ratings, selections and best season."""
    return trends.summarize_careers(
        League(spark, data_dir, settings).labelled("team_id", "mins", "pts")
    )


def season_over_season(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each player's year-over-year rating and team changes, and their selection streak."""
    return trends.compute_yearly_changes(
        League(spark, data_dir, settings).labelled("team_id")
    )


def team_win_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each team's total win shares with its actual win-loss record."""
    league = League(spark, data_dir, settings)
    team_records = games.compute_team_records(
        league[schemas.GAME_LOGS], settings.window
    )
    return trends.compute_team_contributions(league.rating_terms, team_records)


def player_rolling_form(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each player's impact estimate (PIE) per game, with five-game rolling and season-to-date averages."""
    league = League(spark, data_dir, settings)
    return trends.compute_rolling_form(
        league[schemas.PLAYER_BOX_SCORES], league.game_list
    )


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each player-season into team stints, showing trades and stints that the ratings credit to another team."""
    league = League(spark, data_dir)
    input_tables = (schemas.PLAYER_BOX_SCORES, schemas.GAME_LOGS, schemas.PLAYER_TOTALS)
    return history.build_team_stints(*(league[table] for table in input_tables))
