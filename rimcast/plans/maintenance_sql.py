"""DuckDB SQL equivalents of the jobs in ``maintenance``."""

from rimcast import schemas
from rimcast.operators.history import TRACKED_COLUMNS
from rimcast.plans.common_sql import (
    PADDED_ID,
    format_each,
    finite_or_null,
    override_inputs,
    with_ctes,
)
from rimcast.plans.games_sql import (
    CLEAN_GAME_LOGS,
    GAME_SEASONS,
    PADDED_LOGS,
    PLAYER_BOXES,
    TEAM_BOXES,
)
from rimcast.plans.ingest import BOX_ROW_COLUMNS
from rimcast.plans.ingest_sql import BOX_PAYLOAD_ROWS, SEASON_INGEST
from rimcast.plans.ratings_sql import RATING_TERMS

_VALUE_COLUMNS = ("team_id", *schemas.PLAYER_RATES)


def latest_totals_sql(table: schemas.Table) -> str:
    """Build a query for the most recently fetched row per player-season or team-season in the season payloads."""
    return f"""
    SELECT {format_each("#", table.columns)}, payload_id
    FROM ({SEASON_INGEST}) JOIN (SELECT payload_id, fetched_at FROM season_payloads) USING (payload_id)
    WHERE endpoint = '{table.name}'
    QUALIFY row_number() OVER (
        PARTITION BY {format_each("#", table.key)} ORDER BY fetched_at DESC, payload_id DESC, row_pos DESC) = 1"""


def upsert_totals_sql(table: schemas.Table) -> str:
    join_keys = format_each("#", table.key)
    return with_ctes(
        f"""
        SELECT * REPLACE ({finite_or_null("mins")} AS mins), 'kept' AS outcome FROM {table.name} ANTI JOIN newest USING ({join_keys})
        UNION ALL BY NAME SELECT *, 'replaced' AS outcome FROM newest SEMI JOIN {table.name} USING ({join_keys})
        UNION ALL BY NAME SELECT *, 'inserted' AS outcome FROM newest ANTI JOIN {table.name} USING ({join_keys})""",
        newest=latest_totals_sql(table),
    )


FIRST_FETCHED_BOX_SCORES = f"""
FROM ({BOX_PAYLOAD_ROWS}) SEMI JOIN ({CLEAN_GAME_LOGS}) USING (game_id)
QUALIFY payload_id = min(payload_id) OVER (PARTITION BY target, game_id)"""

_LATEST_BOX_SCORES = f"""
SELECT * EXCLUDE (fetched_at)
FROM ({BOX_PAYLOAD_ROWS}) JOIN (SELECT payload_id, fetched_at FROM box_payloads) USING (payload_id)
QUALIFY rank() OVER (PARTITION BY target, game_id ORDER BY fetched_at DESC, payload_id DESC) = 1"""

BOX_SCORE_LOAD = with_ctes(
    f"""
    SELECT {format_each("#", BOX_ROW_COLUMNS)}
    FROM (FROM held UNION ALL BY NAME FROM ({FIRST_FETCHED_BOX_SCORES}) ANTI JOIN held USING (target, game_id))""",
    held=f"""
    SELECT 'player' AS target, * FROM ({PLAYER_BOXES})
    UNION ALL BY NAME SELECT 'team' AS target, * FROM ({TEAM_BOXES})""",
)

BOX_SCORE_RELOAD = (
    f"FROM ({_LATEST_BOX_SCORES}) SEMI JOIN ({CLEAN_GAME_LOGS}) USING (game_id)"
)

BOX_SCORE_COMPACTION = f"""
SELECT game_id, player_id, team_id, season, {format_each("#", schemas.PLAYER_RATES)}, count(*) OVER versions AS copies
FROM ({PLAYER_BOXES}) LEFT JOIN ({GAME_SEASONS}) USING (game_id)
WINDOW versions AS (PARTITION BY game_id, player_id)
QUALIFY row_number() OVER (versions ORDER BY loaded_at DESC, {format_each("# DESC NULLS LAST", _VALUE_COLUMNS)}) = 1"""

BOX_SCORE_CORRECTIONS = with_ctes(
    f"""
    SELECT game_id, player_id,
        CASE WHEN o.team_id IS NULL THEN 'added' WHEN n.team_id IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
        list_filter([{format_each("CASE WHEN outcome = 'changed' AND o.# IS DISTINCT FROM n.# THEN '#' END", _VALUE_COLUMNS)}],
            lambda title: title IS NOT NULL) AS changed_columns,
        o.pie AS old_pie, n.pie AS new_pie
    FROM (FROM held SEMI JOIN refetched USING (game_id)) o
    FULL JOIN (FROM refetched SEMI JOIN held USING (game_id)) n USING (game_id, player_id)
    WHERE ({format_each("o.#", _VALUE_COLUMNS)}) IS DISTINCT FROM ({format_each("n.#", _VALUE_COLUMNS)})""",
    held=BOX_SCORE_COMPACTION,
    refetched=f"""
    FROM ({_LATEST_BOX_SCORES}) WHERE target = 'player'
    QUALIFY row_pos = min(row_pos) OVER (PARTITION BY game_id, player_id)""",
)

PLAYER_TOTALS_UPSERT = upsert_totals_sql(schemas.PLAYER_TOTALS)

GAME_LOG_APPEND = with_ctes(
    """
    SELECT *, CAST(NULL AS BIGINT) AS payload_id FROM held
    UNION ALL
    SELECT (SELECT coalesce(max(row_ord), -1) FROM held) + row_number() OVER (ORDER BY payload_id, row_pos),
        game_id, team_id, game_date, season, wl, pts, payload_id
    FROM incoming ANTI JOIN held USING (game_id, team_id)""",
    held=PADDED_LOGS,
    incoming=f"""
    FROM (SELECT * REPLACE ({PADDED_ID} AS game_id) FROM ({SEASON_INGEST}) WHERE endpoint = 'game_logs')
    QUALIFY row_number() OVER (PARTITION BY game_id, team_id ORDER BY payload_id, row_pos) = 1""",
)

_REFRESHED_TERMS = override_inputs(
    with_ctes(
        override_inputs(
            RATING_TERMS,
            player_box_scores="FROM loaded WHERE target = 'player'",
            team_box_scores="FROM loaded WHERE target = 'team'",
            player_totals=upsert_totals_sql(schemas.PLAYER_TOTALS),
            team_totals=upsert_totals_sql(schemas.TEAM_TOTALS),
        ),
        loaded=BOX_SCORE_LOAD,
    ),
    game_logs=GAME_LOG_APPEND,
)

RATINGS_REFRESH = f"""
SELECT player_id, season, fresh.per, fresh.ws, stale.per AS old_per, stale.ws AS old_ws, stale.mins IS NULL AS is_new
FROM ({_REFRESHED_TERMS}) fresh LEFT JOIN ({RATING_TERMS}) stale USING (player_id, season)"""

PLAYER_TOTALS_HISTORY = with_ctes(
    f"""
    SELECT player_id, season, CAST(row_number() OVER versions AS INTEGER) AS version_no, fetched_at AS valid_from,
        lead(fetched_at) OVER versions AS valid_to, payload_id,
        coalesce(lead(fetch_no) OVER versions, n_fetches + 1) - fetch_no AS fetches,
        list_filter([{format_each("CASE WHEN fetch_no > 1 AND earlier.# IS DISTINCT FROM # THEN '#' END", TRACKED_COLUMNS)}],
            lambda title: title IS NOT NULL) AS changed_columns,
        {format_each("#", TRACKED_COLUMNS)}
    FROM compared
    WHERE earlier IS DISTINCT FROM struct_pack({format_each("#", TRACKED_COLUMNS)})
    WINDOW versions AS (PARTITION BY player_id, season ORDER BY fetched_at)""",
    kept=f"""
    FROM ({SEASON_INGEST}) JOIN (SELECT payload_id, fetched_at FROM season_payloads) USING (payload_id)
    WHERE endpoint = 'player_totals'
    QUALIFY row_number() OVER (
        PARTITION BY player_id, season, fetched_at ORDER BY payload_id DESC, row_pos DESC) = 1""",
    compared=f"""
    SELECT *, row_number() OVER in_time AS fetch_no, count(*) OVER (PARTITION BY player_id, season) AS n_fetches,
        lag(struct_pack({format_each("#", TRACKED_COLUMNS)})) OVER in_time AS earlier
    FROM kept
    WINDOW in_time AS (PARTITION BY player_id, season ORDER BY fetched_at)""",
)
