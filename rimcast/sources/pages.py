"""Parsing of saved all-star game pages.

A page shows the score in its first table and the two rosters in the next two. A list item may name
the injured players and their replacements, who count as selected too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.functions import markup
from rimcast.operators.relational import with_column_evaluated_once
from rimcast.runtime import materialize
from rimcast.settings import LabelYears

ROSTER_TABLE_NUMBERS = (2, 3)

# First-cell values that identify non-player roster rows.
NON_PLAYER_LABELS = ("Reserves", "Team Totals")

# Text that identifies the list item containing the injury note.
NOTE_MARKER = "Did not play"

# Matches a player page URL and captures the hexadecimal player id.
PLAYER_URL_PATTERN = r"^/people/([0-9A-Fa-f]{1,15})\.html\z"


def with_status(pages: DataFrame, years: LabelYears) -> DataFrame:
    """Add each page's ``visible`` markup, ``n_tables`` and validation ``status`` (``ok`` for usable pages)."""
    with_visible = with_column_evaluated_once(
        pages, "visible", markup.strip_comments_and_scripts(F.col("html"))
    )
    with_table_count = with_column_evaluated_once(
        with_visible,
        "n_tables",
        F.coalesce(markup.count_elements(F.col("visible"), "table"), F.lit(0)),
    )
    status = (
        F.when(~_is_label_year(years), "skipped_year")
        .when(F.isnull("visible"), "no_html")
        .when(F.col("n_tables") < max(ROSTER_TABLE_NUMBERS), "too_few_tables")
        .otherwise("ok")
    )
    return with_table_count.withColumn("status", status)


def extract_names_and_rejects(
    pages: DataFrame, years: LabelYears
) -> tuple[DataFrame, DataFrame]:
    """Return the ``extract_selected_names`` rows and the pages to refetch, with their ``reason``, in one pass."""
    validated = with_status(pages.filter(_is_label_year(years)), years)
    is_valid = F.col("status") == "ok"
    reject = F.when(
        ~is_valid, F.struct(*pages.columns, F.col("status").alias("reason"))
    )
    mentions = F.inline_outer(
        F.when(is_valid, F.concat(_extract_roster_cells(), _extract_note_links()))
    )
    raw_names = _with_raw_name(
        validated.withColumn("reject", reject).select("season_year", "reject", mentions)
    )
    results = materialize(
        raw_names.filter(_is_player() | F.isnotnull("reject")).select(
            "season_year", "raw_name", "reject"
        )
    )
    return results.filter("reject IS NULL").drop("reject"), results.filter(
        "reject IS NOT NULL"
    ).select("reject.*")


def extract_roster_names(pages: DataFrame, years: LabelYears) -> DataFrame:
    """Extract the player name from the first cell of each roster row, with its table and row numbers."""
    names = _extract_names(pages, years, _extract_roster_cells())
    return names.selectExpr(
        "page_id", "season_year", "table_no", "position AS row_no", "raw_name"
    )


def extract_note_names(pages: DataFrame, years: LabelYears) -> DataFrame:
    """Extract the player names linked in each page's first injury note, with their link numbers."""
    return _extract_names(pages, years, _extract_note_links()).selectExpr(
        "page_id", "season_year", "position AS link_no", "raw_name"
    )


def extract_selected_names(pages: DataFrame, years: LabelYears) -> DataFrame:
    """Extract player names from rosters and injury notes in one pass. Supports streaming DataFrames."""
    return _extract_names(
        pages, years, F.concat(_extract_roster_cells(), _extract_note_links())
    ).select("season_year", "raw_name")


def extract_linked_names(pages: DataFrame, years: LabelYears) -> DataFrame:
    """Return the ``extract_selected_names`` rows plus ``linked_id``, the player id in each name's link or null."""
    hex_id = F.regexp_extract(
        markup.extract_first_href(F.col("mention")), PLAYER_URL_PATTERN, 1
    )
    linked_id = F.conv(hex_id, 16, 10).try_cast("bigint").alias("linked_id")
    return _extract_names(
        pages, years, F.concat(_extract_roster_cells(), _extract_note_links())
    ).select("season_year", "raw_name", linked_id)


def audit_pages(pages: DataFrame, years: LabelYears) -> DataFrame:
    """Report each page's status, its name counts and the earlier page it duplicates, if any."""
    validated = with_column_evaluated_once(
        with_status(pages, years), "digest", F.sha2("html", 256)
    )
    mentions = F.when(
        F.col("status") == "ok",
        F.concat(_extract_roster_cells(), _extract_note_links()),
    )
    raw_names = _with_raw_name(validated.select("*", F.inline_outer(mentions)))
    counts = [
        F.count_if(_is_player() & condition).cast("int").alias(name)
        for name, condition in (
            ("n_roster_names", F.isnotnull("table_no")),
            ("n_note_names", F.isnull("table_no")),
        )
    ]
    summary = materialize(
        raw_names.groupBy("page_id", "season_year", "status", "n_tables", "digest").agg(
            *counts
        )
    )
    content_key = ["season_year", "digest"]
    originals = summary.groupBy(*content_key).agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    with_original = summary.join(
        materialize(originals.filter("copies > 1")), content_key, "left"
    )
    return with_original.selectExpr(
        *summary.drop("digest").columns,
        "IF(original < page_id, original, NULL) AS copy_of"
    )


def _is_label_year(years: LabelYears) -> Column:
    in_range = F.col("season_year").between(
        years.first_label_year, years.last_label_year
    )
    return in_range & ~F.col("season_year").isin(list(years.skipped_years))


def _extract_names(pages: DataFrame, years: LabelYears, mentions: Column) -> DataFrame:
    valid_pages = with_status(pages.filter(_is_label_year(years)), years).filter(
        "status = 'ok'"
    )
    return _with_raw_name(
        valid_pages.select("page_id", "season_year", F.inline(mentions))
    ).filter(_is_player())


def _with_raw_name(mentions: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        mentions, "raw_name", markup.extract_plain_text(F.col("mention"))
    )


def _is_player() -> Column:
    name = F.col("raw_name")
    return (name != "") & (F.isnull("table_no") | ~name.isin(*NON_PLAYER_LABELS))


def _extract_roster_cells() -> Column:
    def extract_first_cells(table: Column, index: Column) -> Column:
        rows = markup.extract_elements(markup.strip_table_head(table), "tr")
        return _build_mentions(
            F.transform(rows, lambda row: markup.extract_first_element(row, "th|td")),
            index + ROSTER_TABLE_NUMBERS[0],
        )

    rosters = F.slice(
        markup.extract_elements(F.col("visible"), "table"),
        ROSTER_TABLE_NUMBERS[0],
        len(ROSTER_TABLE_NUMBERS),
    )
    return F.flatten(F.transform(rosters, extract_first_cells))


def _extract_note_links() -> Column:
    notes = F.filter(
        markup.extract_elements(F.col("visible"), "li"),
        lambda item: item.contains(NOTE_MARKER),
    )
    return _build_mentions(
        markup.extract_elements(F.coalesce(F.get(notes, 0), F.lit("")), "a"),
        F.lit(None).cast("int"),
    )


def _build_mentions(snippets: Column, table_no: Column) -> Column:
    """Wrap each HTML snippet in a struct with its 1-based position and table number (null for the injury note)."""
    return F.transform(
        snippets,
        lambda snippet, index: F.struct(
            table_no.alias("table_no"),
            (index + 1).alias("position"),
            snippet.alias("mention"),
        ),
    )
