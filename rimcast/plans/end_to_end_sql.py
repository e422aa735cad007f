"""DuckDB reference query for ``end_to_end.full_run``, excluding the random forest predictions."""

from rimcast import schemas
from rimcast.plans.common_sql import override_inputs, with_ctes
from rimcast.plans.features_sql import TRAINING_TABLE
from rimcast.plans.ingest_sql import SEASON_INGEST
from rimcast.plans.labels_sql import SELECTION_LABELS
from rimcast.plans.maintenance_sql import FIRST_FETCHED_BOX_SCORES, latest_totals_sql

LABELLED_RATINGS_FROM_RESPONSES = override_inputs(
    with_ctes(
        override_inputs(
            f"SELECT player_id, season, player_name, ts_pct, per, ws, selected FROM ({TRAINING_TABLE})",
            player_box_scores="FROM loaded WHERE target = 'player'",
            team_box_scores="FROM loaded WHERE target = 'team'",
            player_totals=latest_totals_sql(schemas.PLAYER_TOTALS),
            team_totals=latest_totals_sql(schemas.TEAM_TOTALS),
            selections=SELECTION_LABELS,
        ),
        loaded=FIRST_FETCHED_BOX_SCORES,
    ),
    game_logs=f"""
    SELECT *, row_number() OVER (ORDER BY payload_id, row_pos) AS row_ord
    FROM ({SEASON_INGEST}) WHERE endpoint = 'game_logs'""",
)
