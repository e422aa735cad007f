"""Reports on rated players: season leaders, careers, year-over-year changes, teams and rolling form."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimcast.functions.calendar import season_label
from rimcast.operators.box_scores import get_latest_revisions
from rimcast.operators.relational import top_k_per_group
from rimcast.operators.running import with_running_means
from rimcast.runtime import materialize, force_skew_join_optimization
from rimcast.schemas import PLAYER_SEASON, TEAM_SEASON

FORM_WINDOW_GAMES = 5

# Round to this many decimals before ranking so that floating-point summation order cannot break ties.
TIE_DECIMALS = 9


def rank_season_leaders(
    features_df: DataFrame, metrics: Sequence[str], places: int, min_minutes: float
) -> DataFrame:
    """Return the top ``places`` players per season and metric, among those with at least ``min_minutes``."""
    qualified_df = features_df.filter(F.col("mins") >= min_minutes)
    unpivoted_df = qualified_df.unpivot(
        [*PLAYER_SEASON, "player_name"], list(metrics), "metric", "metric_value"
    )
    non_null_df = unpivoted_df.filter("metric_value IS NOT NULL").withColumn(
        "metric_value", F.col("metric_value").cast("double")
    )
    rounded_df = non_null_df.withColumn("score", F.round("metric_value", TIE_DECIMALS))
    leaders_df = top_k_per_group(
        rounded_df, ["season", "metric"], [F.desc("score"), "player_id"], places
    )
    return leaders_df.select(
        "season", "metric", "place", "player_id", "player_name", "metric_value"
    )


def summarize_careers(training_df: DataFrame) -> DataFrame:
    """Aggregate to one row per player. Career PER is weighted by minutes; the best season has the most win shares."""
    return training_df.groupBy("player_id").agg(
        F.max_by("player_name", "season").alias("player_name"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        _value_at_max_win_shares("season").alias("best_season"),
        F.count("*").alias("seasons"),
        F.count_distinct("team_id").alias("teams"),
        F.sum("selected").alias("times_selected"),
        F.sum("pts").alias("total_pts"),
        F.sum("ws").alias("total_ws"),
        F.expr(
            "try_divide(sum(per * mins), sum(IF(per IS NULL, NULL, mins))) AS career_per"
        ),
    )


def compute_yearly_changes(training_df: DataFrame) -> DataFrame:
    """Compute year-over-year changes and the current selection streak for each player-season.

    Malformed season labels are filtered out, so each window partition has at most one row per year.
    """
    year = F.col("season_year")
    player_window = Window.partitionBy("player_id").orderBy(year)
    is_consecutive = F.lag(year).over(player_window) == year - 1
    previous = F.when(
        is_consecutive,
        F.lag(F.struct("per", "ws", "team_id", "selected")).over(player_window),
    )
    lagged_df = training_df.filter(F.col("season") == season_label(year)).withColumn(
        "previous", previous
    )
    streak_start = F.max(F.when(F.expr("NOT previous.selected <=> 1"), year)).over(
        player_window
    )
    return lagged_df.withColumn("streak_start", streak_start).selectExpr(
        *PLAYER_SEASON,
        "per - previous.per AS per_change",
        "ws - previous.ws AS ws_change",
        "team_id != previous.team_id AS team_changed",
        "selected",
        "selected * (season_year - streak_start + 1) AS selection_streak",
    )


def compute_team_contributions(
    ratings_df: DataFrame, team_records_df: DataFrame
) -> DataFrame:
    """Return total win shares, the top player and the win-loss record for each team-season."""
    teams_df = ratings_df.groupBy(*TEAM_SEASON).agg(
        F.count("*").alias("players"),
        F.sum("ws").alias("team_ws"),
        _value_at_max_win_shares("player_id").alias("top_player_id"),
    )
    return teams_df.join(team_records_df, TEAM_SEASON, "left").fillna(
        0, ["wins", "losses"]
    )


def compute_rolling_form(
    player_box_scores_df: DataFrame, games_df: DataFrame
) -> DataFrame:
    """Return each player's impact estimate (PIE) per game, with five-game rolling and season-to-date means.

    ``games_df`` must have one row per game. Players from both teams are included.
    """
    # Checkpoint the games so that Spark can split skewed partitions in the join.
    dated_games_df = materialize(
        games_df.filter("game_date IS NOT NULL").select(
            "game_id", "season", "game_date"
        )
    )
    with force_skew_join_optimization(games_df.sparkSession):
        latest_df = get_latest_revisions(
            player_box_scores_df, dated_games_df.hint("shuffle_hash"), ["pie"], "inner"
        )
    played_df = latest_df.filter("pie IS NOT NULL").select(
        "game_id", "season", "player_id", "pie", "game_date"
    )
    rolling_df = with_running_means(
        played_df, PLAYER_SEASON, ["game_date", "game_id"], "pie", FORM_WINDOW_GAMES
    )
    columns = ("player_id", "game_id", "season", "game_date")
    return rolling_df.selectExpr(
        *columns,
        "int(position) AS game_no",
        "pie",
        "moving_mean AS pie_last5",
        "mean_so_far AS pie_to_date",
    )


def _value_at_max_win_shares(column: str) -> Column:
    """Return the minimum of ``column`` among the rows with the highest ``ws``, or null if every ``ws`` is null."""
    return F.expr(f"min_by({column}, IF(ws IS NULL, NULL, struct(-ws, {column})))")
