"""Deduplicate box scores across copies, revisions and repeated fetches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.functions.numbers import finite_or_null_columns
from rimcast.operators.games import with_padded_ids
from rimcast.operators.relational import (
    with_derived_columns,
    first_per_key,
    last_per_key,
    apply_bloom_filter,
    union_by_name,
)
from rimcast.runtime import materialize
from rimcast.schemas import PLAYER_RATES

GAME_PLAYER_KEY = ["game_id", "player_id"]

# The value columns of a player's box score, in the order used to break ties between revisions.
COMPARED_COLUMNS = ("team_id", *PLAYER_RATES)


def normalize_box_scores(box_scores: DataFrame) -> DataFrame:
    """Pad game ids to full length and replace non-finite values with null."""
    double_cols = [name for name, sql_type in box_scores.dtypes if sql_type == "double"]
    return with_padded_ids(box_scores).withColumns(finite_or_null_columns(double_cols))


def get_latest_revisions(
    player_box_scores: DataFrame,
    games: DataFrame | None = None,
    values: Sequence[str] = COMPARED_COLUMNS,
    how: str = "left",
) -> DataFrame:
    """Return the most recently loaded row per game and player, with the row count before deduplication in ``copies``.

    If given, ``games`` (one row per game) is joined with join type ``how``. The join runs first so that both steps
    share one shuffle. Of the ``COMPARED_COLUMNS``, only ``values`` are shuffled and returned. If they skip a
    tie-breaking column, the result is materialized eagerly and the tied rows are re-read with all columns.
    """
    full_rows = normalize_box_scores(player_box_scores).select(
        *GAME_PLAYER_KEY, "loaded_at", *COMPARED_COLUMNS
    )
    order_cols = ["loaded_at", *values]
    copy_count = F.count("*").alias("copies")
    revisions = full_rows.select(*GAME_PLAYER_KEY, *order_cols)
    if games is not None:
        revisions = revisions.join(games, "game_id", how)
    if tuple(values) == COMPARED_COLUMNS[: len(values)]:
        return last_per_key(revisions, GAME_PLAYER_KEY, order_cols, copy_count).drop(
            "loaded_at"
        )
    # A tie only matters if reversing the sort order of the latest load's values selects a different row.
    reverse_key = F.struct(
        "loaded_at",
        *(
            F.expr(f"coalesce(-double({name}), double('inf')) AS {name}")
            for name in values
        ),
    )
    latest = last_per_key(
        revisions,
        GAME_PLAYER_KEY,
        order_cols,
        copy_count,
        F.max(reverse_key).alias("lowest"),
    )
    flagged = latest.withColumn("tied", reverse_key != F.col("lowest")).drop(
        "loaded_at", "lowest"
    )
    return _break_ties(materialize(flagged), full_rows, values).drop("tied")


def _break_ties(
    latest: DataFrame, full_rows: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Reselect ``values`` for the ``tied`` rows of ``latest``, using all columns of ``full_rows`` as tie-breakers."""
    tied = materialize(latest.filter("tied").drop(*values))
    join_key = F.struct(*GAME_PLAYER_KEY)
    latest_full_rows = last_per_key(
        apply_bloom_filter(full_rows, tied, GAME_PLAYER_KEY),
        GAME_PLAYER_KEY,
        ["loaded_at", *COMPARED_COLUMNS],
    )
    resolved = tied.join(
        latest_full_rows.select(join_key.alias("key"), *values),
        join_key == F.col("key"),
    ).drop("key")
    return union_by_name([latest.filter("NOT tied"), materialize(resolved)])


def get_first_payloads(df: DataFrame) -> DataFrame:
    """Return the first ingested ``payload_id`` for each game in the fetched rows."""
    return df.groupBy("game_id").agg(F.min("payload_id").alias("payload_id"))


def get_latest_payloads(df: DataFrame) -> DataFrame:
    """Return the most recently fetched ``payload_id`` for each game."""
    return last_per_key(
        df.select("game_id", "fetched_at", "payload_id"),
        ["game_id"],
        ["fetched_at", "payload_id"],
    )


def get_latest_player_rows(player_rows: DataFrame) -> DataFrame:
    """Return one row per game and player from the game's latest payload."""
    latest = player_rows.join(
        get_latest_payloads(player_rows), "payload_id", "left_semi"
    )
    return first_per_key(
        latest.select(*GAME_PLAYER_KEY, "row_pos", *COMPARED_COLUMNS),
        GAME_PLAYER_KEY,
        ["row_pos"],
    ).drop("row_pos")


def diff_box_scores(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the player rows added, removed or changed between two versions of the same games."""
    before, after = (
        df.select(*GAME_PLAYER_KEY, F.struct(*COMPARED_COLUMNS).alias(side))
        for side, df in (("old", old), ("new", new))
    )
    changes = before.join(after, GAME_PLAYER_KEY, "full").filter("NOT old <=> new")
    changed_cols_sql = ", ".join(
        f"IF(outcome != 'changed' OR old.{name} <=> new.{name}, NULL, '{name}')"
        for name in COMPARED_COLUMNS
    )
    formulas = {
        "outcome": "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END",
        "changed_columns": f"array_compact(array({changed_cols_sql}))",
        "old_pie": "old.pie",
        "new_pie": "new.pie",
    }
    return with_derived_columns(changes, formulas).drop("old", "new")
