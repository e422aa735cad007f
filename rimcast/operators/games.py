"""Deduplicate and filter raw game logs into the list of eligible games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.functions.calendar import (
    is_in_date_window,
    parse_leading_date,
    pad_game_id,
)
from rimcast.operators.relational import first_per_key, union_by_name
from rimcast.schemas import CLEANED_GAME_LOGS, TEAM_SEASON
from rimcast.settings import GameWindow


def with_padded_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("game_id", pad_game_id())


def first_logged(logs: DataFrame, both_teams: bool = False) -> DataFrame:
    """Return the earliest log row per game, or per game and team if ``both_teams`` is set."""
    keys = ["game_id", "team_id"] if both_teams else ["game_id"]
    return first_per_key(with_padded_ids(logs), keys, ["row_ord"])


def filter_games_in_window(first_rows: DataFrame, window: GameWindow) -> DataFrame:
    """Keep the ``first_logged`` rows that are dated inside the window, and parse their dates."""
    in_window = first_rows.filter(is_in_date_window(window))
    return in_window.withColumn("game_date", parse_leading_date()).select(
        *CLEANED_GAME_LOGS.columns
    )


def clean_games(logs: DataFrame, window: GameWindow) -> DataFrame:
    """Deduplicate games, then filter by date. Only the first row is checked, even if a later one would pass."""
    return filter_games_in_window(
        first_logged(logs.select(*CLEANED_GAME_LOGS.columns), window.both_teams), window
    )


def game_seasons(logs: DataFrame) -> DataFrame:
    """Return the season of every logged game, regardless of its date."""
    return first_logged(logs.select("game_id", "season", "row_ord")).drop("row_ord")


def find_unloaded_games(
    games: DataFrame, player_box_scores: DataFrame, team_box_scores: DataFrame
) -> DataFrame:
    """Return the games missing from either box-score table, flagged with ``needs_players`` and ``needs_teams``."""
    source_flags = union_by_name(
        box_scores.select(pad_game_id().alias("game_id"), F.lit(True).alias(flag))
        for flag, box_scores in (
            ("players", player_box_scores),
            ("teams", team_box_scores),
        )
    )
    loaded = source_flags.groupBy("game_id").agg(
        F.max("players").alias("players"), F.max("teams").alias("teams")
    )
    return (
        games.join(loaded, "game_id", "left")
        .withColumns(
            {"needs_players": F.isnull("players"), "needs_teams": F.isnull("teams")}
        )
        .filter("needs_players OR needs_teams")
        .drop("players", "teams")
    )


def compute_team_records(logs: DataFrame, window: GameWindow) -> DataFrame:
    """Count wins and losses per team and season, including both teams of each game."""
    team_games = first_logged(logs.drop("pts"), both_teams=True).filter(
        is_in_date_window(window)
    )
    return team_games.groupBy(*TEAM_SEASON).agg(
        F.count_if(F.col("wl") == "W").alias("wins"),
        F.count_if(F.col("wl") == "L").alias("losses"),
    )
