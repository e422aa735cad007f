"""Approximate box-score summaries. Sketches are fixed-size and mergeable, so they scale to any group size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.operators.box_scores import normalize_box_scores
from rimcast.operators.quality import UNKNOWN_SEASON

RATE_METRICS = ("pace", "ts_pct", "usg_pct", "pie")
QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Distinct counts are exact up to 2 ** 14 values and have a standard error of 0.8% above that.
SKETCH_BITS = 14


def estimate_rate_quantiles(
    player_box_scores: DataFrame, game_seasons: DataFrame
) -> DataFrame:
    """Estimate five quantiles of each single-game rate per season, with an exact count of non-null values."""
    probabilities = ", ".join(map(str, QUANTILES.values()))
    summaries = ", ".join(
        f"""struct('{name}' AS metric, count({name}) AS n_values,
            percentile_approx({name}, array({probabilities}), {QUANTILE_ACCURACY}) AS quantiles)"""
        for name in RATE_METRICS
    )
    by_season = _join_game_seasons(player_box_scores, game_seasons).groupBy("season")
    metrics = by_season.agg(F.expr(f"array({summaries}) AS metrics")).selectExpr(
        "season", "inline(metrics)"
    )
    quantiles = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return metrics.filter("n_values > 0").selectExpr(
        "season", "metric", "n_values", *quantiles
    )


def estimate_distinct_counts(
    player_box_scores: DataFrame, game_seasons: DataFrame
) -> DataFrame:
    """Estimate distinct players and games by team, by season and overall by merging team-season Theta sketches."""
    by_team_season = _join_game_seasons(player_box_scores, game_seasons).groupBy(
        "team_id", "season"
    )
    sketches = by_team_season.agg(
        F.count("*").alias("n_rows"),
        F.theta_sketch_agg("player_id", SKETCH_BITS).alias("players"),
        F.theta_sketch_agg("game_id", SKETCH_BITS).alias("games"),
    )
    grouping_expr = "stack(3, 'team', string(team_id), 'season', season, 'all', 'all') AS (group_kind, group_key)"
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, SKETCH_BITS)).alias(name)
        for name in ("players", "games")
    ]
    regrouped = sketches.selectExpr("*", grouping_expr).groupBy(
        "group_kind", "group_key"
    )
    return regrouped.agg(F.sum("n_rows").alias("n_rows"), *estimates)


def _join_game_seasons(box_scores: DataFrame, game_seasons: DataFrame) -> DataFrame:
    return (
        normalize_box_scores(box_scores)
        .join(game_seasons, "game_id", "left")
        .fillna({"season": UNKNOWN_SEASON})
    )
