"""Data quality checks that report input problems before they silently affect the ratings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimcast.functions.calendar import (
    is_in_date_window,
    parse_leading_date,
    season_label,
)
from rimcast.functions.numbers import finite_or_null
from rimcast.operators.box_scores import normalize_box_scores
from rimcast.operators.games import first_logged, with_padded_ids
from rimcast.operators.relational import (
    with_derived_columns,
    flag_matches,
    union_by_name,
)
from rimcast.schemas import PLAYER_SEASON, TEAM_SEASON, Table
from rimcast.settings import GameWindow, LabelYears, SeasonRange

UNKNOWN_SEASON = "unknown"


def check_totals(totals: DataFrame, table: Table) -> DataFrame:
    """Count the rows of the player or team totals that fail each data quality check."""
    metric_cols = [
        name
        for name, sql_type in table.columns.items()
        if sql_type != "string" and name not in table.required
    ]
    checks = {
        "missing_value": " OR ".join(f"{name} IS NULL" for name in metric_cols),
        "negative_value": " OR ".join(f"{name} < 0" for name in metric_cols),
        "part_exceeds_whole": "fgm > fga OR fg3m > fgm OR ftm > fta OR oreb > reb",
        "points_mismatch": "pts != 2BD * fgm + fg3m + ftm",
    }
    counts = totals.withColumn("mins", finite_or_null("mins")).selectExpr(
        "count(*) AS n_rows", *_failure_count_exprs(checks)
    )
    return _unpivot_checks(counts, table)


def check_box_scores(box_scores: DataFrame, table: Table) -> DataFrame:
    """Count the player or team box scores that fail each check. Player rows with a note may have missing values."""
    is_player_table = "player_id" in table.columns
    id_col, pct_col = (
        ("player_id", "usg_pct") if is_player_table else ("team_id", "oreb_pct")
    )
    has_nulls = " OR ".join(
        f"{name} IS NULL"
        for name, sql_type in table.columns.items()
        if sql_type == "double"
    )
    checks = {
        "missing_value": (
            f"({has_nulls}) AND note IS NULL" if is_player_table else has_nulls
        ),
        "out_of_range": f"pace <= 0 OR {pct_col} NOT BETWEEN 0 AND 1",
    }
    grouped = normalize_box_scores(box_scores).groupBy("game_id", id_col)
    counts = grouped.agg(
        F.count("*").alias("n_rows"), *map(F.expr, _failure_count_exprs(checks))
    )
    sums = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("n_rows", *checks, "repeated_key")
    ]
    return _unpivot_checks(
        with_derived_columns(counts, {"repeated_key": "n_rows - 1"}).selectExpr(*sums),
        table,
    )


def _failure_count_exprs(checks: Mapping[str, str]) -> list[str]:
    return [f"count_if({condition}) AS {name}" for name, condition in checks.items()]


def _unpivot_checks(counts: DataFrame, table: Table) -> DataFrame:
    tagged = counts.select(F.lit(table.name).alias("table_name"), "*")
    return tagged.unpivot(["table_name", "n_rows"], None, "check_name", "n_failed")


def find_game_log_anomalies(logs: DataFrame) -> DataFrame:
    """Return the games whose logs do not have exactly two rows, two teams, one season and one valid date."""
    parsed_logs = with_padded_ids(logs).withColumn("game_date", parse_leading_date())
    games = parsed_logs.groupBy("game_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("team_id").alias("n_teams"),
        F.count_distinct("season").alias("n_seasons"),
        F.count_distinct("game_date").alias("n_dates"),
        F.count_if(F.isnull("game_date")).alias("n_bad_dates"),
        F.min("row_ord").alias("first_row_ord"),
    )
    return games.filter(
        "NOT (n_rows = 2 AND n_teams = 2 AND n_seasons = 1 AND n_dates = 1 AND n_bad_dates = 0)"
    )


def count_box_score_outcomes(
    box_scores: Mapping[str, DataFrame], logs: DataFrame, window: GameWindow
) -> DataFrame:
    """Count box-score rows per target, season and cleaning outcome (retained, or the reason for being dropped)."""
    tagged = union_by_name(
        df.select(F.lit(name).alias("target"), "game_id", "team_id")
        for name, df in box_scores.items()
    )
    team_games = (
        with_padded_ids(tagged)
        .groupBy("target", "game_id", "team_id")
        .agg(F.count("*").alias("n_rows"))
    )
    first_logs = first_logged(logs.drop("wl", "pts"))
    games = first_logs.select(
        "game_id",
        "season",
        F.col("team_id").alias("first_team"),
        is_in_date_window(window).alias("dated"),
    )
    joined = team_games.join(games, "game_id", "left")
    if window.both_teams:
        eligible_games = first_logged(logs.drop("wl", "pts"), both_teams=True).filter(
            is_in_date_window(window)
        )
        joined = flag_matches(joined, eligible_games, ["game_id", "team_id"], "counted")
    else:
        joined = with_derived_columns(
            joined, {"counted": "dated AND team_id = first_team"}
        )
    outcome_expr = """CASE
        WHEN counted THEN 'counted'
        WHEN season IS NULL THEN 'unknown_game'
        WHEN NOT dated THEN 'date_filtered'
        ELSE 'other_team'
    END"""
    classified = with_derived_columns(joined, {"fate": outcome_expr}).fillna(
        {"season": UNKNOWN_SEASON}
    )
    outcome_counts = classified.groupBy("target", "season", "fate").agg(
        F.sum("n_rows").alias("n_rows"), F.count_distinct("game_id").alias("n_games")
    )
    # Each window partition has at most four rows, one per outcome.
    season_rows = F.sum("n_rows").over(Window.partitionBy("target", "season"))
    return outcome_counts.withColumn("row_share", F.col("n_rows") / season_rows)


def find_unrated_players(
    player_totals: DataFrame,
    player_rates: DataFrame,
    team_totals: DataFrame,
    team_rates: DataFrame,
    ratings: DataFrame,
) -> DataFrame:
    """Return the player-seasons missing ``per`` or ``ws``, each with the first ``reason`` that applies."""
    unrated = player_totals.join(
        ratings.filter("per IS NOT NULL AND ws IS NOT NULL"), PLAYER_SEASON, "left_anti"
    )
    flagged = flag_matches(unrated, player_rates, PLAYER_SEASON, "has_box_score")
    flagged = flag_matches(flagged, team_totals, TEAM_SEASON, "has_team_totals")
    flagged = flag_matches(flagged, team_rates, TEAM_SEASON, "has_team_box_score")
    reason_expr = """CASE
        WHEN NOT has_box_score THEN 'no_box_score'
        WHEN NOT has_team_totals THEN 'no_team_totals'
        WHEN NOT has_team_box_score THEN 'no_team_box_score'
        WHEN (mins > 0) IS NOT TRUE THEN 'no_minutes'
        WHEN fga = 0 OR fta = 0 THEN 'no_attempts'
        ELSE 'undefined_term'
    END AS reason"""
    return flagged.withColumn("mins", finite_or_null("mins")).selectExpr(
        *PLAYER_SEASON, "player_name", "team_id", reason_expr
    )


def reconcile_totals(player_totals: DataFrame, team_totals: DataFrame) -> DataFrame:
    """Reconcile each team's points and minutes against the sums over its players."""
    player_sums = player_totals.groupBy(*TEAM_SEASON).agg(
        F.count("*").alias("players"),
        F.sum("pts").alias("player_pts"),
        F.sum(finite_or_null("mins")).alias("player_mins"),
    )
    teams = team_totals.select(
        *TEAM_SEASON,
        F.col("pts").alias("team_pts"),
        finite_or_null("mins").alias("team_mins"),
        F.lit(True).alias("listed"),
    )
    formulas = {
        "pts_gap": "team_pts - player_pts",
        "mins_ratio": "try_divide(player_mins, team_mins)",
        "status": """CASE
            WHEN listed IS NULL THEN 'no_team_row'
            WHEN players = 0 THEN 'no_players'
            WHEN team_pts IS NULL THEN 'unknown'
            WHEN pts_gap = 0 THEN 'match'
            ELSE 'mismatch'
        END""",
    }
    joined = player_sums.join(teams, TEAM_SEASON, "full").fillna(
        0, ["players", "player_pts", "player_mins"]
    )
    return with_derived_columns(joined, formulas).select(
        *TEAM_SEASON, "players", "player_pts", "team_pts", *formulas
    )


def build_collection_calendar(
    logs: DataFrame,
    player_totals: DataFrame,
    selections: DataFrame,
    seasons: SeasonRange,
    labels: LabelYears,
) -> DataFrame:
    """Return one row per year, with whether statistics and labels are expected and the counts collected."""
    first_year = min(seasons.years[0], labels.first_label_year)
    last_year = max(seasons.years[-1], labels.last_label_year)
    year = F.col("id").cast("int")
    calendar = logs.sparkSession.range(
        first_year, last_year + 1, numPartitions=1
    ).select(
        year.alias("season_year"),
        season_label(year).alias("season"),
        year.between(seasons.years[0], seasons.years[-1]).alias("stats_expected"),
        year.isin(labels.years).alias("labels_expected"),
    )
    games = (
        with_padded_ids(logs)
        .groupBy("season")
        .agg(F.count_distinct("game_id").alias("games"))
    )
    players = player_totals.groupBy("season").agg(F.count("*").alias("players"))
    names = selections.groupBy("season_year").agg(
        F.count_distinct("player_name").alias("selected_names")
    )
    count_cols = ["games", "players", "selected_names"]
    joined = (
        calendar.join(games, "season", "left")
        .join(players, "season", "left")
        .join(names, "season_year", "left")
    )
    return joined.fillna(0, count_cols).select(*calendar.columns, *count_cols)
