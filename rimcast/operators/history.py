"""Player history tables: team stints and SCD Type 2 versions of fetched season totals."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.functions.calendar import parse_leading_date
from rimcast.operators.box_scores import GAME_PLAYER_KEY, get_latest_revisions
from rimcast.operators.games import first_logged
from rimcast.operators.relational import (
    first_per_key,
    join_with_isolated_shuffle,
    last_per_key,
)
from rimcast.operators.running import with_run_number
from rimcast.runtime import materialize, force_skew_join_optimization
from rimcast.schemas import PLAYER_SEASON, PLAYER_TOTALS

TRACKED_COLUMNS = {
    name: dtype
    for name, dtype in PLAYER_TOTALS.columns.items()
    if name not in PLAYER_SEASON
}

VERSION_COLUMNS = {
    "player_id": "bigint",
    "season": "string",
    "version_no": "int",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "payload_id": "bigint",
    "fetches": "bigint",
    "changed_columns": "array<string>",
    **TRACKED_COLUMNS,
}


def build_team_stints(
    player_box_scores: DataFrame, logs: DataFrame, player_totals: DataFrame
) -> DataFrame:
    """Return one row per stint: a player's consecutive games for one team in a season.

    Games without a valid date are excluded. ``is_totals_team`` indicates whether the season totals, and
    therefore the ratings, attribute the player to that team.
    """
    first_rows = first_logged(logs.select("game_id", "game_date", "season", "row_ord"))
    games = first_rows.select(
        "game_id", "season", parse_leading_date().alias("game_date")
    ).filter("game_date IS NOT NULL")
    # Checkpoint the games so that Spark can split a skewed game key in the join.
    latest = get_latest_revisions(
        player_box_scores, materialize(games).hint("shuffle_hash"), ["team_id", "poss"]
    )
    player_games = latest.select(
        "season", *GAME_PLAYER_KEY, "poss", "team_id", "game_date"
    ).filter("game_date IS NOT NULL")
    with force_skew_join_optimization(player_games.sparkSession):
        runs = with_run_number(
            player_games, PLAYER_SEASON, ["game_date", "game_id"], ["team_id"]
        )
    stints = runs.groupBy(
        *PLAYER_SEASON, F.col("run_no").cast("int").alias("stint_no"), "team_id"
    ).agg(
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.count("*").alias("games"),
        F.expr("sum(coalesce(poss, 0)) AS poss_sum"),
    )
    stints = materialize(stints)
    totals_teams = player_totals.selectExpr(*PLAYER_SEASON, "team_id AS totals_team")
    seasons = stints.groupBy(*PLAYER_SEASON).agg(F.sum("poss_sum").alias("season_poss"))
    return join_with_isolated_shuffle(
        stints, seasons.join(totals_teams, PLAYER_SEASON, "left"), PLAYER_SEASON
    ).selectExpr(
        *stints.columns,
        "try_divide(poss_sum, season_poss) AS poss_share",
        "team_id = totals_team AS is_totals_team",
    )


def one_per_fetch(fetched: DataFrame) -> DataFrame:
    """Deduplicate by player, season and fetch time, keeping the last ingested row."""
    return last_per_key(
        fetched, [*PLAYER_SEASON, "fetched_at"], ["payload_id", "row_pos"]
    )


def build_totals_history(fetches: DataFrame) -> DataFrame:
    """Merge consecutive ``one_per_fetch`` rows with equal totals into versions, each valid until the next begins."""
    runs = with_run_number(
        fetches, PLAYER_SEASON, ["fetched_at"], list(TRACKED_COLUMNS)
    )
    version_key = [*PLAYER_SEASON, "run_no"]
    versions = materialize(
        first_per_key(runs, version_key, ["fetched_at"], F.count("*").alias("fetches"))
    )
    prev_versions = versions.select(
        *PLAYER_SEASON,
        F.expr("run_no + 1 AS run_no"),
        F.struct(*TRACKED_COLUMNS).alias("old"),
    )
    next_versions = versions.selectExpr(
        *PLAYER_SEASON, "run_no - 1 AS run_no", "fetched_at AS valid_to"
    )
    change_exprs = (
        f"IF(run_no = 1 OR old.{name} <=> {name}, NULL, '{name}')"
        for name in TRACKED_COLUMNS
    )
    metadata_columns = {
        "version_no": F.col("run_no").cast("int"),
        "valid_from": F.col("fetched_at"),
        "changed_columns": F.array_compact(F.array(*map(F.expr, change_exprs))),
    }
    joined = versions.join(prev_versions, version_key, "left").join(
        next_versions, version_key, "left"
    )
    return joined.withColumns(metadata_columns).select(*VERSION_COLUMNS)


def get_totals_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the player totals known at ``as_of``, which must be timezone-naive like the fetch times."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    is_valid = (F.col("valid_from") <= as_of_ts) & (
        F.isnull("valid_to") | (F.col("valid_to") > as_of_ts)
    )
    return versions.filter(is_valid).select(*PLAYER_TOTALS.columns)
