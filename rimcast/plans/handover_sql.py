"""DuckDB SQL equivalents of the jobs in ``handover``."""

from rimcast.plans.common_sql import format_each, override_inputs, with_ctes
from rimcast.plans.exchange_sql import with_csv_inputs
from rimcast.plans.features_sql import FEATURE_TABLE, labelled
from rimcast.plans.games_sql import CLEAN_GAME_LOGS
from rimcast.plans.ingest import SEASON_ROW_COLUMNS
from rimcast.plans.ingest_sql import SEASON_INGEST
from rimcast.plans.labels_sql import SELECTION_LABELS

RAW_TABLE_HANDOVER = with_ctes(
    f"""
    SELECT endpoint AS table_name, payload_id, row_pos, row_ord, {format_each("#", SEASON_ROW_COLUMNS)},
        CASE WHEN endpoint = 'game_logs' THEN row_ord IN (SELECT row_ord FROM ({CLEAN_GAME_LOGS})) END AS cleaned
    FROM (FROM game_logs UNION ALL BY NAME FROM totals)""",
    fetched=f"FROM ({SEASON_INGEST}) JOIN (SELECT payload_id, fetched_at FROM season_payloads) USING (payload_id)",
    game_logs="""
    SELECT *, row_number() OVER (ORDER BY payload_id, row_pos) - 1 AS row_ord
    FROM fetched WHERE endpoint = 'game_logs'""",
    totals="""
    FROM fetched WHERE endpoint != 'game_logs'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY endpoint, season, coalesce(player_id, team_id)
        ORDER BY fetched_at DESC, payload_id DESC, row_pos DESC)""",
)

_EMPTY_TEXT_AS_NULL = format_each(
    "nullif(#, '') AS #", ("season", "player_name", "team_abbreviation")
)
_STORED_FEATURES = f"SELECT * REPLACE ({_EMPTY_TEXT_AS_NULL}) FROM ({FEATURE_TABLE})"

RELABELLED_FEATURES = f"""
SELECT *, CASE WHEN selected > old_selected THEN 'gained' WHEN selected < old_selected THEN 'lost' ELSE 'same' END
    AS label_change
FROM (
    SELECT *, CAST(
        EXISTS (FROM selections s WHERE s.player_name = t.player_name AND s.season_year = t.season_year) AS INTEGER
    ) AS old_selected
    FROM ({override_inputs(labelled(_STORED_FEATURES), selections=SELECTION_LABELS)}) t
)"""

# Feature rows built from the delivered CSV files for scoring.
DELIVERED_FEATURES = with_csv_inputs(_STORED_FEATURES)
