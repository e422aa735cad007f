"""Match all-star selections, which have only a name and a year, to player-seasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.functions.calendar import season_end_year
from rimcast.functions.names import first_word, fold_accents
from rimcast.operators.relational import flag_matches, last_per_key
from rimcast.runtime import broadcast_summary

LABEL_KEY = ["player_name", "season_year"]


def with_season_year(df: DataFrame) -> DataFrame:
    return df.withColumn("season_year", season_end_year())


def with_name_keys(
    df: DataFrame, aliases: DataFrame, name_col: str = "player_name"
) -> DataFrame:
    """Add ``name_key``: the alias for the name's first word, falling back to the accent-folded name.

    Also adds ``aliased``, which indicates whether an alias was used.
    """
    name = F.col(name_col)
    joined = df.join(aliases, first_word(name) == F.col("first_word"), "left")
    return joined.withColumns(
        {
            "name_key": F.coalesce("full_name", fold_accents(name)),
            "aliased": F.isnotnull("full_name"),
        }
    ).drop("first_word", "full_name")


def canonicalize_selections(page_names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Convert names from roster pages to selections identified by name key. Duplicates are kept."""
    return with_name_keys(page_names, aliases, "raw_name").selectExpr(
        "name_key AS player_name", "season_year"
    )


def aggregate_appearances(selections: DataFrame) -> DataFrame:
    """Return each name's distinct selection years in ascending order, and their count. Supports streaming input."""
    years = selections.groupBy("player_name").agg(
        F.sort_array(F.collect_set("season_year")).alias("season_years")
    )
    return years.select(
        "player_name", F.size("season_years").alias("appearances"), "season_years"
    )


def label_by_name(features: DataFrame, selections: DataFrame) -> DataFrame:
    """Add ``season_year`` and ``selected`` by exact name, keeping only the highest player id per name and season."""
    deduplicated = with_season_year(
        last_per_key(features, ["player_name", "season"], ["player_id"])
    )
    return _mark_selected(deduplicated, selections, LABEL_KEY)


def label_by_name_key(
    features: DataFrame, selections: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Label by joining on name keys, keeping players who share a name and excluding years with no selections."""
    keyed = with_name_keys(with_season_year(features), aliases).drop("aliased")
    labelled_years = broadcast_summary(selections.select("season_year").distinct())
    eligible = keyed.join(labelled_years, "season_year", "left_semi").select(
        *keyed.columns
    )
    return _mark_selected(
        eligible, with_name_keys(selections, aliases), ["name_key", "season_year"]
    )


def _mark_selected(
    df: DataFrame, selections: DataFrame, join_keys: list[str]
) -> DataFrame:
    flagged = flag_matches(df, selections, join_keys, "selected")
    return flagged.selectExpr(*df.columns, "CAST(selected AS INT) AS selected")
