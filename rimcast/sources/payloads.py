"""Parsing of raw payloads from the statistics feed.

A payload body is a JSON object whose ``resultSets`` lists tables, each with ``headers`` and a
``rowSet`` of rows. An invalid payload never fails a job: it is tagged with a ``reason`` for quarantine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast import schemas
from rimcast.functions.numbers import safe_cast_sql
from rimcast.operators.games import with_padded_ids
from rimcast.operators.relational import (
    with_derived_columns,
    with_column_evaluated_once,
)
from rimcast.runtime import materialize, repartition_small_scan
from rimcast.settings import SeasonRange
from rimcast.sources.cells import CellReader, filter_accepted

SEASON_TABLES = (schemas.GAME_LOGS, schemas.PLAYER_TOTALS, schemas.TEAM_TOTALS)

# The tables in a game payload, in order of appearance.
BOX_TABLES = {"player": schemas.PLAYER_BOX_SCORES, "team": schemas.TEAM_BOX_SCORES}

# Sort columns for deduplication: among rows with the same key, the highest is the latest.
FETCH_ORDER = {"fetched_at": "timestamp_ntz", "payload_id": "bigint", "row_pos": "int"}

# The order in which fetched rows landed.
LANDING_ORDER = ["payload_id", "row_pos"]

# Standard JSON only: no single quotes, bare NaN or Infinity. Schema mismatches set the corrupt record column.
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'stumbled')"""

# Spark ignores anything after the first JSON value, so parse the body in an array followed by a sentinel ("seal"):
# its own hash, which it cannot contain. If the body is exactly one complete object, the sentinel comes second.
_IS_SINGLE_JSON_OBJECT = f"""exists(array(sha1(body)), seal -> exists(
    array(from_json(concat('[', body, ',{{"seal":"', seal, '"}}]'), 'array<struct<seal: string>>', {_STRICT_JSON_OPTIONS})),
    listed -> size(listed) = 2 AND get(listed, 0) IS NOT NULL AND get(listed, 1).seal = seal))"""

_TABLE_FIELDS = "headers: array<string>, rowSet: array<array<string>>"

# Group 1 captures an entire object key; group 2 captures the closing quote of any other string.
_KEY_OR_STRING_PATTERN = r'("(?:[^"\\]++|\\.)*+"\s*+:)|"(?:[^"\\]++|\\.)*+(")'

_BOX_READER = CellReader("target", BOX_TABLES, known=["game_id"])


def parse_payloads(payloads: DataFrame, n_tables: int) -> DataFrame:
    """Add each payload's parsed ``tables``, or a reject ``reason`` if it is invalid. Supports streaming DataFrames."""
    syntax_error_sql = rf"""CASE
        WHEN body IS NULL OR NOT body RLIKE r'(?U)\S' THEN 'empty_body'
        WHEN ({_IS_SINGLE_JSON_OBJECT}) IS NOT TRUE THEN 'bad_json'
    END"""
    schema_error_sql = f"""CASE
        WHEN found IS NULL OR size(found) = 0 THEN 'no_tables'
        WHEN size(found) < {n_tables} THEN 'too_few_tables'
        WHEN exists(found, t -> t.headers IS NULL OR t.rowSet IS NULL OR exists(t.rowSet, r -> r IS NULL))
            THEN 'bad_table'
    END"""
    syntax_checked = with_column_evaluated_once(
        payloads, "bad_syntax", F.expr(syntax_error_sql)
    )
    parsed = with_column_evaluated_once(
        syntax_checked,
        "found",
        F.expr(
            f"IF(bad_syntax IS NULL, {_build_parse_tables_sql('body', n_tables)}, NULL)"
        ),
    )
    validated = with_derived_columns(
        parsed,
        {
            "reason": f"coalesce(bad_syntax, {schema_error_sql})",
            "tables": "IF(reason IS NULL, found, NULL)",
        },
    )
    return validated.drop("bad_syntax", "found")


def _build_parse_tables_sql(body_column: str, n_tables: int) -> str:
    """Build SQL to parse the first ``n_tables`` tables of a valid JSON object, with null for schema mismatches.

    A single typed parse handles nearly every body. If it fails, each table is parsed separately, so a
    malformed table that is not needed does not invalidate the payload.
    """

    def build_parse_sql(json_column: str, fields: str, result_sql: str) -> str:
        from_json_sql = f"from_json({json_column}, 'struct<{fields}, stumbled: string>', {_STRICT_JSON_OPTIONS})"
        return f"transform(array({from_json_sql}), parsed -> {result_sql})[0]"

    # Object and string entries both parse as text, but a nested JSON path only resolves for an object.
    is_object_sql = f"get_json_object({body_column}, concat('$.resultSets[', place, '].rowSet')) IS NOT NULL"
    table_sql = f"IF(parsed.stumbled IS NULL AND {is_object_sql}, struct(parsed.headers, parsed.rowSet), NULL)"
    entries_sql = build_parse_sql(
        body_column,
        "resultSets: array<string>",
        f"slice(parsed.resultSets, 1, {n_tables})",
    )
    fallback_sql = f"transform({entries_sql}, (entry, place) -> {build_parse_sql('entry', _TABLE_FIELDS, table_sql)})"
    tables_sql = f"IF(parsed.stumbled IS NULL, slice(parsed.resultSets, 1, {n_tables}), {fallback_sql})"
    return build_parse_sql(
        body_column, f"resultSets: array<struct<{_TABLE_FIELDS}>>", tables_sql
    )


def parse_season_rows(
    payloads: DataFrame,
    seasons: SeasonRange,
    tables: Sequence[schemas.Table] = SEASON_TABLES,
) -> DataFrame:
    """Parse the requested season payloads into typed rows tagged with ``endpoint`` and ``season``.

    Totals are filtered to the configured season segment; game logs are not. Rows with missing keys and
    invalid payloads (one row each) have a ``reason`` and their ``rejected_text``.
    """
    reader = _build_season_reader(tables)
    return _explode_table_rows(_parse_season_tables(payloads, seasons, reader), reader)


def select_fetched_rows(rows: DataFrame, table: schemas.Table) -> DataFrame:
    """Select one table's accepted rows from the output of ``parse_season_rows``, with their fetch metadata."""
    return (
        filter_accepted(rows)
        .filter(F.col("endpoint") == table.name)
        .selectExpr(*table.delivered, *FETCH_ORDER)
    )


def box_rows(payloads: DataFrame) -> DataFrame:
    """Parse game payloads into typed rows, with ``target`` distinguishing player rows from team rows.

    Rows with missing keys and invalid payloads (one row each) have a ``reason`` and their ``rejected_text``.
    """
    return _explode_table_rows(_parse_box_tables(payloads), _BOX_READER).withColumn(
        "note", F.expr("nullif(note, '')")
    )


def extract_season_extras(payloads: DataFrame, seasons: SeasonRange) -> DataFrame:
    """Return one row per accepted ``parse_season_rows`` row and header that is not in the table's schema."""
    reader = _build_season_reader(SEASON_TABLES)
    return _extract_extra_cells(
        _parse_season_tables(payloads, seasons, reader), reader, F.lit(0)
    )


def extract_box_extras(payloads: DataFrame) -> DataFrame:
    """Return one row per accepted ``box_rows`` row and header that is neither a key nor a rate column."""
    return _extract_extra_cells(
        _parse_box_tables(payloads),
        _BOX_READER,
        _array_index(F.lit(list(BOX_TABLES)), F.col("target")),
    )


def _build_season_reader(tables: Sequence[schemas.Table]) -> CellReader:
    return CellReader(
        "endpoint", {table.name: table for table in tables}, known=["season"]
    )


def _parse_season_tables(
    payloads: DataFrame, seasons: SeasonRange, reader: CellReader
) -> DataFrame:
    in_segment = (F.col("endpoint") == schemas.GAME_LOGS.name) | (
        F.col("season_segment") == seasons.segment
    )
    payloads_to_parse = payloads.filter(
        F.col("endpoint").isin(*reader.tables)
        & F.col("season").isin(seasons.labels)
        & in_segment
    )
    return parse_payloads(
        repartition_small_scan(payloads_to_parse, "payload_id"), 1
    ).withColumn("table", F.expr("tables[0]"))


def _parse_box_tables(payloads: DataFrame) -> DataFrame:
    parsed = parse_payloads(with_padded_ids(payloads), len(BOX_TABLES))
    tables_by_target = F.map_from_arrays(F.lit(list(BOX_TABLES)), "tables")
    return parsed.select(
        "*", F.explode_outer(tables_by_target).alias("target", "table")
    )


def _extract_extra_cells(
    tables: DataFrame, reader: CellReader, table_index: Column
) -> DataFrame:
    """Extract cells under unmapped headers as ``cell_text`` (null for JSON numbers) and ``cell_number`` if numeric."""
    mapped_headers = F.when(F.lit(False), None)
    for kind, table in reader.tables.items():
        headers = [
            schemas.header_of(name)
            for name in table.delivered
            if name not in ("season", "note")
        ]
        mapped_headers = mapped_headers.when(
            F.col(reader.kind_column) == kind, F.lit(headers)
        )
    extra_headers = F.transform(
        F.array_except(F.array_compact("headers"), mapped_headers),
        lambda name: F.struct(
            name.alias("header_name"), _array_index(F.col("headers"), name).alias("at")
        ),
    )
    # The parser returns every cell as text. With string values blanked, only numbers start with a digit or minus sign.
    with_blanked_body = filter_accepted(tables).withColumn(
        "emptied", F.regexp_replace("body", _KEY_OR_STRING_PATTERN, "$1$2$2")
    )
    blanked_row_set = F.get(
        F.expr(_build_parse_tables_sql("emptied", len(BOX_TABLES))), table_index
    )["rowSet"]
    flattened = with_blanked_body.select(
        "payload_id",
        reader.kind_column,
        *reader.known,
        "table.*",
        blanked_row_set.alias("shapes"),
    )
    with_positions = with_column_evaluated_once(
        with_column_evaluated_once(flattened, "extras", extra_headers),
        "positions",
        reader.positions(),
    )
    rows = with_positions.select(
        "*", F.posexplode(F.arrays_zip("rowSet", "shapes")).alias("row_pos", "pair")
    )
    validated = with_column_evaluated_once(
        reader.read(rows.withColumn("cells", F.col("pair.rowSet"))),
        "keyless",
        reader.lacks_key(),
    )
    cells = (
        validated.filter("NOT keyless")
        .select("*", F.inline("extras"))
        .withColumn("cell", F.expr("get(cells, at)"))
    )
    return cells.selectExpr(
        f"{reader.kind_column} AS table_name",
        *("payload_id", "row_pos", "game_id", "team_id", "player_id", "header_name"),
        "IF(get(pair.shapes, at) RLIKE '^[-0-9]', NULL, cell) AS cell_text",
        f"{safe_cast_sql('double', 'cell')} AS cell_number",
    )


def _array_index(values: Column, value: Column) -> Column:
    return (F.array_position(values, value) - 1).cast("int")


def _explode_table_rows(tables: DataFrame, reader: CellReader) -> DataFrame:
    metadata_columns = ["payload_id", "fetched_at", reader.kind_column, *reader.known]
    flattened = tables.selectExpr(
        *metadata_columns, "reason", "IF(reason IS NULL, NULL, body) AS body", "table.*"
    )
    with_positions = with_column_evaluated_once(
        flattened, "positions", reader.positions()
    )
    rows = with_positions.select(
        "*", F.posexplode_outer("rowSet").alias("row_pos", "cells")
    )
    typed_rows = reader.read(rows.filter("row_pos IS NOT NULL OR reason IS NOT NULL"))
    validated = with_column_evaluated_once(
        typed_rows,
        "reason",
        F.coalesce("reason", F.when(reader.lacks_key(), "missing_key")),
    )
    rejected_text_sql = (
        "IF(reason = 'missing_key', to_json(cells), body) AS rejected_text"
    )
    return validated.selectExpr(
        *metadata_columns, "row_pos", *reader.columns, "reason", rejected_text_sql
    )


def profile_headers(payloads: DataFrame) -> DataFrame:
    """Profile each header per endpoint: how many valid payloads have it, its position range and its empty cells."""
    tables = filter_accepted(parse_payloads(payloads, 1)).selectExpr(
        "endpoint", "inline(tables)"
    )
    # Append a null header to every payload so the same aggregation also counts payloads per endpoint.
    header_occurrences = tables.selectExpr(
        "endpoint",
        "size(rowSet) AS n_rows",
        """inline(transform(array_append(array_distinct(array_compact(headers)), NULL), header ->
            transform(array(int(array_position(headers, header)) - 1), pos -> named_struct(
                'header_name', header,
                'pos', pos,
                'n_empty', size(filter(rowSet, cells -> coalesce(get(cells, pos), '') = ''))))[0]))""",
    )
    header_stats = materialize(
        header_occurrences.groupBy("endpoint", "header_name").agg(
            F.count("*").alias("payloads_with"),
            F.min("pos").alias("min_pos"),
            F.max("pos").alias("max_pos"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_empty").alias("n_empty"),
        )
    )
    payload_counts = header_stats.filter("header_name IS NULL").selectExpr(
        "endpoint", "payloads_with AS payloads"
    )
    profile = header_stats.filter("header_name IS NOT NULL").join(
        payload_counts, "endpoint"
    )
    missing_count_sql = "payloads - payloads_with AS payloads_without"
    return profile.selectExpr(
        "endpoint",
        "header_name",
        "payloads_with",
        missing_count_sql,
        "min_pos",
        "max_pos",
        "n_rows",
        "n_empty",
    )
