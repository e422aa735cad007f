"""Player comparisons: cohorts, contested selections and similar seasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.models.components import COMPONENTS
from rimcast.operators.neighbours import SearchSpace, find_nearest_neighbours
from rimcast.operators.relational import union_by_name, top_k_per_group


def build_cohorts(projected: DataFrame, picks: DataFrame) -> DataFrame:
    """Return one row per projected player for their label cohort, plus one for each curated list they are on."""
    label_cohorts = projected.selectExpr(
        "'label' AS cohort_source",
        "IF(selected = 1, 'selected', 'not_selected') AS cohort",
        "*",
    )
    list_cohorts = projected.join(picks.distinct(), "player_id").withColumn(
        "cohort_source", F.lit("list")
    )
    return union_by_name([label_cohorts, list_cohorts])


def find_contested_labels(projected: DataFrame, n_neighbours: int) -> DataFrame:
    """Return the players whose label differs from the majority label of their nearest neighbours in PCA space."""
    points = projected.select("player_id", "selected", *COMPONENTS)
    neighbours = find_nearest_neighbours(
        points, points, SearchSpace(COMPONENTS, "player_id"), n_neighbours
    )
    votes = neighbours.groupBy("player_id").agg(
        F.count("*").alias("voters"),
        F.sum("match_selected").cast("int").alias("selected_neighbours"),
    )
    opposing_votes_sql = (
        "IF(selected = 1, voters - selected_neighbours, selected_neighbours)"
    )
    contested = projected.join(votes, "player_id").filter(
        f"2 * {opposing_votes_sql} > voters"
    )
    verdict_sql = "IF(selected = 1, 'disputed', 'snub') AS verdict"
    return contested.selectExpr(
        "player_id", "player_name", verdict_sql, "selected_neighbours", *COMPONENTS
    )


def find_similar_seasons(
    standardized: DataFrame, feature_cols: Sequence[str], season: str, n_matches: int
) -> DataFrame:
    """For each player in ``season``, return the most similar seasons of other players in other years."""
    points = standardized.select("player_id", "season", "selected", *feature_cols)
    queries = points.filter(F.col("season") == season)
    candidates = points.filter(F.col("season") != season)
    neighbours = find_nearest_neighbours(
        queries, candidates, SearchSpace(feature_cols, "player_id"), n_matches
    )
    ranked = top_k_per_group(
        neighbours,
        ["player_id"],
        ["distance", "match_season", "match_player_id"],
        n_matches,
    )
    return ranked.select(
        "player_id",
        "place",
        "match_player_id",
        "match_season",
        "match_selected",
        "distance",
    )
