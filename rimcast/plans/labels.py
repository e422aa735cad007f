"""Jobs that extract all-star selections from saved roster pages and audit how they match player records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast import schemas
from rimcast.functions.romanize import fuzzy_match_key, romanize_name
from rimcast.operators import label_audit, labels
from rimcast.operators.numbering import with_row_number
from rimcast.operators.relational import union_by_name
from rimcast.plans.league import League
from rimcast.runtime import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    repartition_small_scan,
)
from rimcast.settings import DEFAULTS, Settings
from rimcast.sources import pages
from rimcast.sources.exports import write_csv
from rimcast.sources.stored import StoredTable
from rimcast.sources.tables import read_table


def selection_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    aliases_dir: str | None = None,
) -> DataFrame:
    """Extract each year's all-star selections, including injured players, and write the labels as CSV.

    Names are replaced by their alias, or stripped of accents if they have none. Aliases are read from
    ``aliases_dir``, which defaults to ``data_dir``. Invalid pages are written to ``rejects``.
    """
    out_dir = resolve_output_dir(spark, output_dir)
    roster_pages = read_table(spark, data_dir, schemas.ROSTER_PAGES)
    aliases = League(spark, aliases_dir or data_dir).aliases
    names, rejects = pages.extract_names_and_rejects(
        repartition_small_scan(roster_pages, "page_id"), settings.labels
    )
    canonicalized = labels.canonicalize_selections(names, aliases).distinct()
    selections, _ = run_concurrently(
        [
            partial(materialize, canonicalized),
            partial(
                StoredTable.write, rejects, f"{out_dir}/rejects/roster_pages.parquet"
            ),
        ]
    )
    write_csv(selections, f"{out_dir}/selections.csv", schemas.LABEL_HEADERS)
    return selections


def roster_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the raw player names from the two roster tables on each page."""
    return pages.extract_roster_names(
        read_table(spark, data_dir, schemas.ROSTER_PAGES), settings.labels
    )


def did_not_play_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the names of injured players and their replacements from each page's "Did not play" note."""
    return pages.extract_note_names(
        read_table(spark, data_dir, schemas.ROSTER_PAGES), settings.labels
    )


def roster_page_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each roster page's parse status, its name counts, and whether it duplicates an earlier download."""
    return pages.audit_pages(
        read_table(spark, data_dir, schemas.ROSTER_PAGES), settings.labels
    )


def player_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct player name to a normalized key for joining to other sources."""
    league = League(spark, data_dir)
    names = league[schemas.PLAYER_TOTALS].select("player_name").dropna().distinct()
    return labels.with_name_keys(names, league.aliases)


def name_transliteration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Transliterate each distinct name in the player totals and roster pages from any script to ASCII.

    ``match_key`` also normalizes romanization variants, for joining to other sources.
    """
    league = League(spark, data_dir)
    page_names = pages.extract_selected_names(
        league[schemas.ROSTER_PAGES], settings.labels
    )
    mentions = union_by_name(
        [
            league[schemas.PLAYER_TOTALS].selectExpr(
                "player_name", "true AS in_totals", "false AS on_pages"
            ),
            page_names.selectExpr(
                "raw_name AS player_name", "false AS in_totals", "true AS on_pages"
            ),
        ]
    )
    source_flags = [F.max(name).alias(name) for name in ("in_totals", "on_pages")]
    names = mentions.dropna().groupBy("player_name").agg(*source_flags)
    romanized = names.withColumn("ascii_name", romanize_name(F.col("player_name")))
    return romanized.withColumn("match_key", fuzzy_match_key(F.col("ascii_name")))


def romanized_label_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match labels to players whose names differ only in script, accents, case or whitespace."""
    league = League(spark, data_dir)
    return label_audit.find_romanized_matches(
        league[schemas.SELECTIONS], league[schemas.PLAYER_TOTALS]
    )


def appearance_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by number of all-star selections, and list the years they were selected."""
    appearances = labels.aggregate_appearances(
        read_table(spark, data_dir, schemas.SELECTIONS)
    )
    return with_row_number(appearances, [F.desc("appearances"), "player_name"], "place")


def unmatched_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the selections with no match in the training table, with the reason for each."""
    league = League(spark, data_dir, settings)
    return label_audit.find_unmatched_labels(
        league[schemas.SELECTIONS], league[schemas.PLAYER_TOTALS], league.rated_players
    )


def label_name_suggestions(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest alias candidates for each unmatched label, based on edit distance to player names."""
    league = League(spark, data_dir)
    return label_audit.suggest_spellings(
        league[schemas.SELECTIONS],
        league[schemas.PLAYER_TOTALS],
        league.aliases,
        max_distance,
    )


def label_link_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each name-based label match against the player ID in the roster page's link."""
    league = League(spark, data_dir)
    linked_names = pages.extract_linked_names(
        league[schemas.ROSTER_PAGES], settings.labels
    )
    return label_audit.validate_label_links(
        linked_names, league[schemas.PLAYER_TOTALS], league.aliases
    )


def namesake_collisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the rated players who share a name within a season, flagging the one kept in the training table."""
    league = League(spark, data_dir, settings)
    return label_audit.find_name_collisions(
        league.rated_players, league[schemas.SELECTIONS]
    )
