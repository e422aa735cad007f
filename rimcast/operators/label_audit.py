"""Data quality checks for name-based labelling: unmatched labels, misspellings and name collisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.functions.romanize import fuzzy_match_key, romanize_name
from rimcast.operators.labels import LABEL_KEY, with_name_keys, with_season_year
from rimcast.operators.relational import (
    with_derived_columns,
    with_column_evaluated_once,
    flag_matches,
    union_by_name,
)
from rimcast.operators.spelling import find_similar_spellings
from rimcast.runtime import broadcast_summary, materialize

_PLAYER_COLUMNS = ("player_id", "season", "player_name")


def find_unmatched_labels(
    selections: DataFrame, player_totals: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the distinct selections that match no player-season in ``ratings``, each with a ``reason``."""
    players = with_season_year(player_totals)
    sources = {
        "is_label": selections,
        "has_totals": players,
        "is_rated": with_season_year(ratings),
    }
    source_flags = union_by_name(
        df.select(*LABEL_KEY, F.lit(True).alias(flag)) for flag, df in sources.items()
    )
    names = source_flags.groupBy(*LABEL_KEY).agg(
        *(F.max(flag).alias(flag) for flag in sources)
    )
    years = broadcast_summary(
        players.select("season_year", F.lit(True).alias("has_season")).distinct()
    )
    unmatched = names.filter("is_label AND is_rated IS NULL").join(
        years, "season_year", "left"
    )
    reason = "CASE WHEN has_season IS NULL THEN 'no_season' WHEN has_totals THEN 'not_rated' ELSE 'unknown_name' END"
    return unmatched.selectExpr(*LABEL_KEY, f"{reason} AS reason")


def suggest_spellings(
    selections: DataFrame,
    player_totals: DataFrame,
    aliases: DataFrame,
    max_distance: int,
) -> DataFrame:
    """For each unmatched label, return the same-year players whose name key is within ``max_distance`` edits."""

    def with_match_key(df: DataFrame, name_col: str, key_col: str) -> DataFrame:
        return with_name_keys(df, aliases, name_col).select(
            *df.columns, F.lower("name_key").alias(key_col)
        )

    players = _get_named_players(player_totals)
    keyed_labels = materialize(
        with_match_key(_get_unknown_labels(selections, players), "label_name", "probe")
    )
    keyed_players = with_match_key(players, "player_name", "word")
    pairs = find_similar_spellings(
        keyed_labels, keyed_players, ["season_year"], max_distance
    )
    matches = pairs.join(keyed_labels, ["season_year", "probe"]).join(
        keyed_players, ["season_year", "word"]
    )
    return matches.select("label_name", "season_year", *_PLAYER_COLUMNS, "distance")


def find_romanized_matches(
    selections: DataFrame, player_totals: DataFrame
) -> DataFrame:
    """For each unmatched label, return the same-year players whose romanized name matches phonetically."""

    def with_match_key(df: DataFrame, name_col: str) -> DataFrame:
        romanized = with_column_evaluated_once(
            df, "ascii_name", romanize_name(F.col(name_col))
        )
        return romanized.withColumn("match_key", fuzzy_match_key(F.col("ascii_name")))

    players = _get_named_players(player_totals)
    labels = with_match_key(
        _get_unknown_labels(selections, players), "label_name"
    ).drop("ascii_name")
    matches = labels.filter("match_key != ''").join(
        with_match_key(players, "player_name"), ["season_year", "match_key"]
    )
    return matches.select("label_name", "season_year", *_PLAYER_COLUMNS, "ascii_name")


def find_name_collisions(ratings: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the players sharing a name (including null) in a season, and whether labelling by name keeps each."""
    # Wrap the name in an array to make the join null-safe, so that null names form one group.
    players = materialize(ratings.select(*_PLAYER_COLUMNS)).withColumn(
        "name", F.array("player_name")
    )
    name_counts = players.groupBy("season", "player_name").agg(
        F.count("*").alias("namesakes"), F.max("player_id").alias("kept_id")
    )
    collisions = flag_matches(
        with_season_year(name_counts.filter("namesakes > 1")),
        selections,
        LABEL_KEY,
        "name_selected",
    )
    collisions = collisions.withColumn("name", F.array("player_name")).drop(
        "player_name"
    )
    colliding_players = with_derived_columns(
        players.join(collisions, ["season", "name"]), {"kept": "player_id = kept_id"}
    )
    return colliding_players.select(
        *_PLAYER_COLUMNS, "namesakes", "kept", "name_selected"
    )


def validate_label_links(
    linked_names: DataFrame, player_totals: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the linked player, the name-matched player and a ``verdict`` for each distinct year, label and link.

    Name collisions resolve to the highest player id, as in the training table.
    """
    keyed = with_name_keys(linked_names, aliases, "raw_name")
    labels = keyed.selectExpr(
        "season_year", "name_key AS label_name", "linked_id"
    ).distinct()
    players = with_season_year(player_totals.select(*_PLAYER_COLUMNS))
    by_name = players.groupBy("season_year", F.col("player_name").alias("label_name"))
    matched = labels.join(
        by_name.agg(F.max("player_id").alias("matched_id")),
        ["season_year", "label_name"],
        "left",
    )
    by_id = players.groupBy("season_year", F.col("player_id").alias("linked_id"))
    # Checkpoint so that Spark can split the skewed partition: labels without a link all share a null key.
    player_lookup = materialize(
        by_id.agg(F.max(F.struct("season", "player_name")).alias("player"))
    )
    joined = matched.join(player_lookup, ["season_year", "linked_id"], "left")
    verdict = """CASE
        WHEN linked_id IS NULL THEN 'no_link'
        WHEN player IS NULL THEN 'unknown_player'
        WHEN matched_id IS NULL THEN 'missed'
        WHEN matched_id != linked_id THEN 'wrong_player'
        ELSE 'right'
    END AS verdict"""
    return joined.selectExpr(
        *labels.columns, "player.player_name AS linked_name", "matched_id", verdict
    )


def _get_named_players(player_totals: DataFrame) -> DataFrame:
    return with_season_year(
        player_totals.select(*_PLAYER_COLUMNS).filter("player_name IS NOT NULL")
    )


def _get_unknown_labels(selections: DataFrame, players: DataFrame) -> DataFrame:
    unknown = selections.distinct().join(
        players.select(LABEL_KEY).distinct(), LABEL_KEY, "left_anti"
    )
    return unknown.withColumnRenamed("player_name", "label_name")
