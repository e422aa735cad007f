"""DuckDB SQL equivalents of the final tables produced by the jobs in ``streams``."""

from rimcast import schemas
from rimcast.plans.common_sql import override_inputs
from rimcast.plans.games_sql import PLAYER_BOXES, PLAYER_SEASON_RATES
from rimcast.plans.ingest_sql import PAYLOAD_REJECTS
from rimcast.plans.labels_sql import APPEARANCES, SELECTION_LABELS
from rimcast.plans.maintenance_sql import upsert_totals_sql

DEDUPLICATED_PLAYER_RATES = override_inputs(
    f"SELECT * EXCLUDE (teams) FROM ({PLAYER_SEASON_RATES})",
    player_box_scores=f"SELECT DISTINCT * FROM ({PLAYER_BOXES})",
)

HOURLY_FETCH_HEALTH = f"""
SELECT CAST(fetched_at AS DATE) AS fetch_date, CAST(hour(fetched_at) AS INTEGER) AS fetch_hour,
    count(*) AS payloads, count(reason) AS rejected, count(reason) / count(*) AS reject_share,
    CAST(sum(coalesce(length(body), 0)) AS BIGINT) AS body_chars
FROM box_payloads LEFT JOIN (SELECT payload_id, reason FROM ({PAYLOAD_REJECTS}) WHERE feed = 'box') USING (payload_id)
GROUP BY ALL"""

ROSTER_PAGE_APPEARANCES = override_inputs(APPEARANCES, selections=SELECTION_LABELS)

MERGED_TEAM_TOTALS = (
    f"SELECT * EXCLUDE (outcome) FROM ({upsert_totals_sql(schemas.TEAM_TOTALS)})"
)
