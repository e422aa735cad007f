"""Season aggregates of the box scores, which are by far the largest tables.

A box-score row is eligible if its game and team are in the cleaned game list, which supplies its season.
Rows are not deduplicated, and missing values are ignored per column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.functions.numbers import finite_or_null
from rimcast.operators.games import with_padded_ids
from rimcast.operators.relational import apply_bloom_filter
from rimcast.runtime import fits_broadcast
from rimcast.schemas import PLAYER_SEASON, TEAM_RATES, TEAM_SEASON
from rimcast.settings import RATE_FEATURES

_GAME_TEAM_KEY = ["game_id", "team_id"]


def join_eligible_games(box_scores: DataFrame, games: DataFrame) -> DataFrame:
    return with_padded_ids(box_scores).join(games, _GAME_TEAM_KEY)


def team_rates(team_box_scores: DataFrame, games: DataFrame) -> DataFrame:
    """Compute mean pace and offensive rebound percentage per team and season."""
    means = [F.avg(finite_or_null(name)).alias(name) for name in TEAM_RATES]
    return (
        join_eligible_games(team_box_scores, games)
        .groupBy(*TEAM_SEASON)
        .agg(_box_row_count(), *means)
    )


def player_rates(player_box_scores: DataFrame, games: DataFrame) -> DataFrame:
    """Compute mean true shooting, usage and impact per player and season, across all the player's teams.

    ``games`` is read more than once. If it is too large to broadcast, a Bloom filter drops most ineligible
    box scores before the shuffle.
    """
    if fits_broadcast(games.count()):
        games = F.broadcast(games)
    else:
        player_box_scores = apply_bloom_filter(
            with_padded_ids(player_box_scores), games, _GAME_TEAM_KEY
        )
    return compute_player_means(
        join_eligible_games(player_box_scores, games),
        F.count_distinct("team_id").alias("teams"),
    )


def compute_player_means(eligible_scores: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the row count, any ``extra_aggs`` and the mean of each rate feature per player and season."""
    means = [F.avg(finite_or_null(name)).alias(name) for name in RATE_FEATURES]
    return eligible_scores.groupBy(*PLAYER_SEASON).agg(
        _box_row_count(), *extra_aggs, *means
    )


def compute_player_sums(player_box_scores: DataFrame, games: DataFrame) -> DataFrame:
    """Sum possessions and pace per player and season, defaulting to 0 for players who did not play."""
    sums = [
        F.coalesce(F.sum(finite_or_null(name)), F.lit(0.0)).alias(f"{name}_sum")
        for name in ("poss", "pace")
    ]
    return (
        join_eligible_games(player_box_scores, games)
        .groupBy(*PLAYER_SEASON)
        .agg(_box_row_count(), *sums)
    )


def _box_row_count() -> Column:
    return F.count("*").alias("box_rows")
