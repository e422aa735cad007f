"""Opponent-adjusted team pace.

A game's pace is modelled as the league's pace plus one effect per team. The effects satisfy

    (games + PRIOR_GAMES) * effect + sum of the opponents' effects = sum of (pace - league pace),

a sparse, symmetric, diagonally dominant system solved with the conjugate gradient method. Diagonal
dominance bounds the error of each effect by the largest residual divided by ``PRIOR_GAMES``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.operators.box_scores import normalize_box_scores
from rimcast.operators.solver import conjugate_gradients
from rimcast.runtime import broadcast_summary, materialize
from rimcast.schemas import TEAM_SEASON

# Regularization: every team is treated as if it had also played this many games at the league's pace.
PRIOR_GAMES = 5


def compute_adjusted_pace(
    team_box_scores: DataFrame, game_seasons: DataFrame
) -> DataFrame:
    """Compute raw and opponent-adjusted pace per team and season from logged games with exactly two teams."""
    pairings = materialize(_aggregate_matchups(team_box_scores, game_seasons))
    mean_pace = F.expr("sum(pace_sum) / sum(games)")
    league_pace = broadcast_summary(
        pairings.groupBy("season").agg(mean_pace.alias("league_pace"))
    )
    team_pace = pairings.groupBy(*TEAM_SEASON).agg(
        F.sum("games").alias("games"), mean_pace.alias("raw_pace")
    )
    unknowns = team_pace.join(league_pace, "season").withColumn(
        "residual", F.expr("games * (raw_pace - league_pace)")
    )
    return conjugate_gradients(
        unknowns, partial(_apply_system_matrix, pairings), PRIOR_GAMES
    ).selectExpr(
        *TEAM_SEASON,
        "games",
        "league_pace",
        "raw_pace",
        "league_pace + effect AS adjusted_pace"
    )


def _aggregate_matchups(
    team_box_scores: DataFrame, game_seasons: DataFrame
) -> DataFrame:
    """Count games and sum the team's pace per season, team and opponent."""
    valid_scores = normalize_box_scores(team_box_scores).filter("pace > 0")
    team_games = valid_scores.groupBy("game_id", "team_id").agg(
        F.avg("pace").alias("pace")
    )
    games = team_games.groupBy("game_id").agg(
        F.count("*").alias("sides"),
        F.min("team_id").alias("low"),
        F.max("team_id").alias("high"),
        F.min_by("pace", "team_id").alias("low_pace"),
        F.max_by("pace", "team_id").alias("high_pace"),
    )
    unpivot_expr = "stack(2, low, high, low_pace, high, low, high_pace) AS (team_id, opponent_id, pace)"
    matchups = (
        games.filter("sides = 2")
        .join(game_seasons, "game_id")
        .selectExpr("season", unpivot_expr)
    )
    return matchups.groupBy(*TEAM_SEASON, "opponent_id").agg(
        F.count("*").alias("games"), F.sum("pace").alias("pace_sum")
    )


def _apply_system_matrix(pairings: DataFrame, state: DataFrame) -> DataFrame:
    state = state.withColumn(
        "scaled", F.col("residual") / (F.col("games") + PRIOR_GAMES)
    )
    matchups = pairings.join(
        state.selectExpr("team_id AS opponent_id", "season", "scaled"),
        ["opponent_id", "season"],
    )
    opponent_sums = matchups.groupBy(*TEAM_SEASON).agg(
        F.expr("sum(games * scaled) AS opposed")
    )
    return state.join(opponent_sums, TEAM_SEASON).selectExpr(
        *state.columns, "residual + opposed AS pull"
    )
