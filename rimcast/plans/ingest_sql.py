"""DuckDB SQL equivalents of the jobs in ``ingest``."""

from rimcast import schemas
from rimcast.plans.common_sql import PADDED_ID, cast_text, with_ctes
from rimcast.plans.ingest import SEASON_ROW_COLUMNS


def cells_by_header_sql(
    table_name_expr: str, tables: dict[str, schemas.Table], columns
) -> str:
    """Build typed column expressions from the ``headers`` and ``cells`` lists; null if a row's table lacks the column."""

    def build_column_expr(column: str) -> str:
        dtypes_by_table = {
            name: table.columns[column]
            for name, table in tables.items()
            if column in table.columns
        }
        value = cast_text(
            f"cells[list_position(headers, '{schemas.header_of(column)}')]",
            max(dtypes_by_table.values()),
        )
        return f"CASE WHEN list_contains({list(dtypes_by_table)}, {table_name_expr}) THEN {value} END AS {column}"

    return ", ".join(map(build_column_expr, columns))


def _validate_payloads_sql(payload_table: str, min_tables: int) -> str:
    return rf"""
    SELECT *, CASE
        WHEN body IS NULL OR regexp_full_match(body, '\s*') THEN 'empty_body'
        WHEN document IS NULL OR json_type(document) != 'OBJECT' THEN 'bad_json'
        WHEN coalesce(json_array_length(document, '$.resultSets'), 0) = 0 THEN 'no_tables'
        WHEN len(result_sets) < {min_tables} THEN 'too_few_tables'
        WHEN len(list_filter(result_sets[:{min_tables}], lambda t:
            json_type(t, '$.headers') = 'ARRAY' AND json_type(t, '$.rowSet') = 'ARRAY'
            AND len(list_filter(json_type(t, '$.rowSet[*]'), lambda kind: kind != 'ARRAY')) = 0)) < {min_tables}
            THEN 'bad_table'
    END AS reason
    FROM (
        SELECT *, json_extract(document, '$.resultSets[*]') AS result_sets
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM {payload_table})
    )"""


def _explode_rows_sql(
    payload_table: str, min_tables: int, result_set_index: int
) -> str:
    return f"""
    SELECT *, json_extract_string(listed, '$[*]') AS cells
    FROM (
        SELECT * EXCLUDE (body, document, result_sets, row_set),
            unnest(row_set) AS listed, CAST(generate_subscripts(row_set, 1) - 1 AS INTEGER) AS row_pos
        FROM (
            SELECT *, json_extract_string(result_sets[{result_set_index}], '$.headers[*]') AS headers,
                json_extract(result_sets[{result_set_index}], '$.rowSet[*]') AS row_set
            FROM ({_validate_payloads_sql(payload_table, min_tables)}) WHERE reason IS NULL
        )
    )"""


_SEASON_TABLES = {
    table.name: table
    for table in (schemas.GAME_LOGS, schemas.PLAYER_TOTALS, schemas.TEAM_TOTALS)
}
_BOX_TABLES = {"player": schemas.PLAYER_BOX_SCORES, "team": schemas.TEAM_BOX_SCORES}

SEASON_INGEST = with_ctes(
    """FROM typed_rows WHERE team_id IS NOT NULL
        AND (endpoint != 'player_totals' OR player_id IS NOT NULL)
        AND (endpoint != 'game_logs' OR game_id IS NOT NULL)""",
    typed_rows=f"""
    SELECT payload_id, row_pos, endpoint, season, {cells_by_header_sql("endpoint", _SEASON_TABLES, SEASON_ROW_COLUMNS[1:])}
    FROM ({_explode_rows_sql("season_payloads", 1, 1)})
    WHERE season IN (SELECT printf('%d-%02d', y, (y + 1) % 100) FROM range(1996, 2023) years(y))
        AND (endpoint = 'game_logs'
            OR endpoint IN ('player_totals', 'team_totals') AND season_segment = 'Pre All-Star')""",
)

BOX_PAYLOAD_ROWS = with_ctes(
    "FROM typed_rows WHERE team_id IS NOT NULL AND (target = 'team' OR player_id IS NOT NULL)",
    typed_rows=f"""
    SELECT target, {PADDED_ID} AS game_id,
        {cells_by_header_sql("target", _BOX_TABLES, ("team_id", "player_id", *schemas.PLAYER_RATES, "oreb_pct"))},
        payload_id, row_pos
    FROM (
        SELECT 'player' AS target, * FROM ({_explode_rows_sql("box_payloads", 2, 1)})
        UNION ALL SELECT 'team', * FROM ({_explode_rows_sql("box_payloads", 2, 2)})
    )""",
)

_CONSUMED_HEADERS = ", ".join(
    f"('{name}', '{schemas.header_of(column)}')"
    for name, table in (_SEASON_TABLES | _BOX_TABLES).items()
    for column in table.delivered
    if column not in ("season", "note")
)

FEED_EXTRA_COLUMNS = with_ctes(
    f"""
    SELECT feed, table_name, payload_id, row_pos, game_id, team_id, player_id, header_name,
        CASE WHEN json_type(listed, '$[*]')[pos] NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN cells[pos] END
            AS cell_text,
        {cast_text("cells[pos]", "double")} AS cell_number
    FROM (
        SELECT *, list_position(headers, header_name) AS pos
        FROM (SELECT *, unnest(list_distinct(headers)) AS header_name FROM usable NATURAL JOIN listed_rows)
    )
    ANTI JOIN (VALUES {_CONSUMED_HEADERS}) known(table_name, header_name) USING (table_name, header_name)""",
    usable=f"""
    SELECT 'season' AS feed, endpoint AS table_name, payload_id, row_pos, game_id, team_id, player_id
    FROM ({SEASON_INGEST})
    UNION ALL SELECT 'box', target, payload_id, row_pos, game_id, team_id, player_id FROM ({BOX_PAYLOAD_ROWS})""",
    listed_rows=" UNION ALL ".join(
        f"SELECT {name} AS table_name, payload_id, row_pos, headers, cells, listed FROM ({_explode_rows_sql(*source)})"
        for name, source in (
            ("endpoint", ("season_payloads", 1, 1)),
            ("'player'", ("box_payloads", 2, 1)),
            ("'team'", ("box_payloads", 2, 2)),
        )
    ),
)

PAYLOAD_REJECTS = f"""
SELECT feed, payload_id, reason, length(body) AS body_chars
FROM (
    SELECT 'season' AS feed, payload_id, reason, body FROM ({_validate_payloads_sql("season_payloads", 1)})
    UNION ALL SELECT 'box', payload_id, reason, body FROM ({_validate_payloads_sql("box_payloads", 2)})
)
WHERE reason IS NOT NULL"""

PAYLOAD_HEADER_DRIFT = with_ctes(
    """
    SELECT endpoint, header_name, count(*) AS payloads_with,
        (SELECT count(*) FROM usable WHERE usable.endpoint = placed.endpoint) - count(*) AS payloads_without,
        min(pos) - 1 AS min_pos, max(pos) - 1 AS max_pos, CAST(sum(len(row_set)) AS BIGINT) AS n_rows,
        CAST(sum(len(list_filter(row_set, lambda cells: coalesce(cells[pos], '') = ''))) AS BIGINT) AS n_empty
    FROM placed GROUP BY endpoint, header_name""",
    usable=f"""
    SELECT endpoint, json_extract_string(result_sets[1], '$.headers[*]') AS headers,
        list_transform(json_extract(result_sets[1], '$.rowSet[*]'), lambda r: json_extract_string(r, '$[*]')) AS row_set
    FROM ({_validate_payloads_sql("season_payloads", 1)}) WHERE reason IS NULL""",
    placed="""
    SELECT *, list_position(headers, header_name) AS pos
    FROM (SELECT *, unnest(list_distinct(headers)) AS header_name FROM usable)""",
)
