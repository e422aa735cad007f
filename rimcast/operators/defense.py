"""Defensive metrics, which the twelve default features mostly omit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.operators.games import first_logged
from rimcast.operators.relational import (
    with_derived_columns,
    join_with_isolated_shuffle,
)
from rimcast.schemas import DEFENSE_COLUMNS, PLAYER_SEASON, TEAM_SEASON

_DEFENSE_FORMULAS = {
    "dreb": "reb - oreb",
    **{
        f"{name}_per100": f"try_divide(100D * {name}, mins * pace / 48)"
        for name in ("dreb", "stl", "blk", "pf")
    },
    "def_rating": "try_divide(100 * pts_allowed, pace)",
}


def compute_points_allowed(logs: DataFrame, game_list: DataFrame) -> DataFrame:
    """Return the game count and mean points allowed per team-season, over listed games with exactly two logged scores."""
    team_scores = first_logged(
        logs.select("game_id", "team_id", "row_ord", "pts"), both_teams=True
    )
    games = team_scores.groupBy("game_id").agg(
        F.expr("count(*) = 2 AND count(pts) = 2 AS is_complete"),
        F.min("team_id").alias("low"),
        F.max("team_id").alias("high"),
        F.min_by("pts", "team_id").alias("low_pts"),
        F.max_by("pts", "team_id").alias("high_pts"),
    )
    complete_games = games.filter("is_complete").join(
        game_list.select("game_id", "season"), "game_id"
    )
    points_allowed = complete_games.selectExpr(
        "season", "stack(2, low, high_pts, high, low_pts) AS (team_id, allowed)"
    )
    return points_allowed.groupBy(*TEAM_SEASON).agg(
        F.count("*").alias("team_games"), F.avg("allowed").alias("pts_allowed")
    )


def with_defense_features(
    features: DataFrame,
    player_totals: DataFrame,
    team_rates: DataFrame,
    points_allowed: DataFrame,
) -> DataFrame:
    """Add the ``DEFENSE_COLUMNS`` to the feature table. Rates are per 100 possessions at the team's pace."""
    teams = (
        team_rates.select(*TEAM_SEASON, "pace")
        .join(points_allowed, TEAM_SEASON, "left")
        .fillna({"team_games": 0})
    )
    players = features.join(
        player_totals.select(*PLAYER_SEASON, "oreb", "pf"), PLAYER_SEASON
    )
    return with_derived_columns(
        join_with_isolated_shuffle(players, teams, TEAM_SEASON), _DEFENSE_FORMULAS
    ).select(*features.columns, *DEFENSE_COLUMNS)
