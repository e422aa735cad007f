"""DuckDB reference queries for the jobs in ``exchange``."""

from rimcast import schemas
from rimcast.plans.common_sql import (
    NUMBER_PATTERN,
    PADDED_ID,
    format_each,
    finite_or_null,
    override_inputs,
    with_ctes,
)
from rimcast.plans.ingest import SEASON_ROW_COLUMNS
from rimcast.plans.ingest_sql import cells_by_header_sql
from rimcast.plans.ratings_sql import RATING_TERMS

_TABLES_BY_KIND = {table.name: table for table in schemas.RATING_INPUTS}
_COLUMNS = (*SEASON_ROW_COLUMNS, *schemas.PLAYER_RATES, "oreb_pct")
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'


def _split_fields_sql(line_expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({line_expr} || ',', '(?:{_FIELD_PATTERN})+') THEN
        list_transform(regexp_extract_all({line_expr} || ',', '{_FIELD_PATTERN}', 1),
            lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END) END"""


_PARSED_FILES = rf"""
SELECT file_id, kind, file_lines, {_split_fields_sql("file_lines[1]")} AS headers
FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS file_lines FROM csv_files)
WHERE file_text != '' AND list_contains({list(_TABLES_BY_KIND)}, kind)"""

_VALIDATED_LINES = with_ctes(
    """
    SELECT *, CASE
        WHEN line_text = header_line THEN 'repeated_header'
        WHEN cells IS NULL OR headers IS NULL OR len(cells) != len(headers) THEN 'field_count'
        WHEN team_id IS NULL
            OR kind NOT LIKE '%totals' AND game_id IS NULL
            OR kind LIKE 'player%' AND player_id IS NULL
            OR kind NOT LIKE '%box_scores' AND season IS NULL THEN 'missing_key'
    END AS reason
    FROM typed_lines""",
    numbered=f"""
    SELECT file_id, kind, headers, file_lines[1] AS header_line, unnest(file_lines) AS line_text,
        CAST(generate_subscripts(file_lines, 1) AS INTEGER) AS line_no
    FROM ({_PARSED_FILES})""",
    split_lines=f"""
    SELECT *, list_transform({_split_fields_sql("line_text")}, lambda field: nullif(field, '')) AS cells
    FROM numbered WHERE line_no > 1 AND line_text != ''""",
    typed_lines=f"SELECT *, {cells_by_header_sql('kind', _TABLES_BY_KIND, _COLUMNS)} FROM split_lines",
)

CSV_IMPORT = f"""
SELECT * REPLACE ({PADDED_ID} AS game_id)
FROM (SELECT file_id, line_no, kind, {format_each("#", _COLUMNS)} FROM ({_VALIDATED_LINES}) WHERE reason IS NULL)"""

CSV_REJECTS = f"SELECT file_id, line_no, kind, reason, line_text FROM ({_VALIDATED_LINES}) WHERE reason IS NOT NULL"

CSV_TYPE_INFERENCE = f"""
SELECT kind, CASE WHEN title = '' THEN '_c0' ELSE title END AS header_name,
    CASE
        WHEN bool_and(regexp_full_match(field, '-?[0-9]{{1,18}}')) FILTER (NOT gap) THEN 'bigint'
        WHEN bool_or(NOT regexp_full_match(field, '{NUMBER_PATTERN}')) FILTER (NOT gap) THEN 'string'
        ELSE 'double'
    END AS inferred_type,
    count(field) AS n_values, count(*) FILTER (gap) AS n_missing,
    count(*) FILTER (regexp_full_match(field, '0[0-9]+')) AS n_leading_zero
FROM (
    SELECT kind, title, coalesce(cell, '') AS field, field IN ('', 'NaN', 'n/a') AS gap
    FROM (SELECT kind, unnest(headers) AS title, unnest(cells) AS cell FROM ({_VALIDATED_LINES}) WHERE reason IS NULL)
    UNION ALL SELECT kind, unnest(headers), NULL, NULL FROM ({_PARSED_FILES})
) GROUP BY kind, header_name"""

CSV_EXPORT = f"""
SELECT * REPLACE (
    {finite_or_null("mins")} AS mins, {format_each("nullif(#, '') AS #", ("season", "player_name", "team_abbreviation"))})
FROM player_totals"""

CSV_EXPORT_INDEXED = f"""
SELECT row_number() OVER (ORDER BY row_ord) - 1 AS row_index,
    * EXCLUDE (row_ord) REPLACE ({format_each("nullif(#, '') AS #", ("game_id", "game_date", "season", "wl"))})
FROM game_logs"""


def _latest_imported_sql(kind: str, id_column: str) -> str:
    return f"""FROM imported WHERE kind = '{kind}'
    QUALIFY row_number() OVER (PARTITION BY {id_column}, season ORDER BY file_id DESC, line_no DESC) = 1"""


def with_csv_inputs(query: str) -> str:
    """Wrap ``query`` so that it reads the five rating input tables from the source CSV files."""
    csv_query = override_inputs(
        query,
        game_logs="""
        SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS row_ord FROM imported WHERE kind = 'game_logs'""",
        player_box_scores="SELECT * EXCLUDE (season) FROM imported WHERE kind = 'player_box_scores'",
        team_box_scores="SELECT * EXCLUDE (season) FROM imported WHERE kind = 'team_box_scores'",
        player_totals=f"""
        SELECT {format_each("#", schemas.PLAYER_TOTALS.columns)} {_latest_imported_sql("player_totals", "player_id")}""",
        team_totals=f"SELECT {format_each('#', schemas.TEAM_TOTALS.columns)} {_latest_imported_sql('team_totals', 'team_id')}",
    )
    return with_ctes(csv_query, imported=CSV_IMPORT)


RATINGS_FROM_CSV = with_csv_inputs(
    f"SELECT player_name, player_id, season, per, ws FROM ({RATING_TERMS})"
)
