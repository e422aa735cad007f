"""DuckDB SQL equivalents of the jobs in ``reports``."""

from rimcast.plans.common_sql import VALID_DATE, format_each
from rimcast.plans.features_sql import FEATURE_TABLE, TRAINING_TABLE
from rimcast.plans.games_sql import CLEAN_GAME_LOGS, PADDED_LOGS, pre_break_games_sql
from rimcast.plans.maintenance_sql import BOX_SCORE_COMPACTION
from rimcast.settings import FEATURES

SEASON_LEADERS = f"""
SELECT season, metric,
    CAST(row_number() OVER (PARTITION BY season, metric ORDER BY round(metric_value, 9) DESC, player_id) AS INTEGER)
        AS place,
    player_id, player_name, metric_value
FROM (
    SELECT *, unnest({list(FEATURES)}) AS metric, unnest([{format_each("#", FEATURES)}]) AS metric_value
    FROM ({FEATURE_TABLE}) WHERE mins >= 100
) WHERE metric_value IS NOT NULL QUALIFY place <= 10"""

CAREER_SUMMARY = f"""
SELECT player_id, last(player_name ORDER BY season) AS player_name, min(season) AS first_season,
    max(season) AS last_season, first(season ORDER BY ws DESC, season) FILTER (ws IS NOT NULL) AS best_season,
    count(*) AS seasons, count(DISTINCT team_id) AS teams, count(*) FILTER (selected = 1) AS times_selected,
    CAST(sum(pts) AS BIGINT) AS total_pts, sum(ws) AS total_ws,
    sum(per * mins) / sum(mins) FILTER (per IS NOT NULL) AS career_per
FROM ({TRAINING_TABLE}) GROUP BY player_id"""

SEASON_OVER_SEASON = f"""
WITH proper AS MATERIALIZED (
    SELECT *, season_year - row_number() OVER (PARTITION BY player_id, selected ORDER BY season_year) AS run
    FROM ({TRAINING_TABLE}) WHERE season = printf('%d-%02d', season_year - 1, season_year % 100)
)
SELECT cur.player_id, cur.season, cur.per - prev.per AS per_change, cur.ws - prev.ws AS ws_change,
    cur.team_id != prev.team_id AS team_changed, cur.selected,
    CAST(cur.selected * row_number() OVER (
        PARTITION BY cur.player_id, cur.selected, cur.run ORDER BY cur.season_year) AS INTEGER) AS selection_streak
FROM proper cur LEFT JOIN proper prev ON prev.player_id = cur.player_id AND prev.season_year = cur.season_year - 1"""

TEAM_WIN_SHARES = f"""
SELECT team_id, season, players, team_ws, top_player_id, coalesce(wins, 0) AS wins, coalesce(losses, 0) AS losses
FROM (
    SELECT team_id, season, count(*) AS players, sum(ws) AS team_ws,
        first(player_id ORDER BY ws DESC, player_id) FILTER (ws IS NOT NULL) AS top_player_id
    FROM ({FEATURE_TABLE}) GROUP BY ALL
) LEFT JOIN (
    SELECT team_id, season, count(*) FILTER (wl = 'W') AS wins, count(*) FILTER (wl = 'L') AS losses
    FROM ({pre_break_games_sql("game_id, team_id")}) GROUP BY ALL
) USING (team_id, season)"""

PLAYER_ROLLING_FORM = f"""
SELECT player_id, game_id, games.season, game_date, CAST(row_number() OVER form AS INTEGER) AS game_no, pie,
    avg(pie) OVER (form ROWS 4 PRECEDING) AS pie_last5, avg(pie) OVER (form ROWS UNBOUNDED PRECEDING) AS pie_to_date
FROM ({BOX_SCORE_COMPACTION}) JOIN ({CLEAN_GAME_LOGS}) games USING (game_id)
WHERE pie IS NOT NULL AND game_date IS NOT NULL
WINDOW form AS (PARTITION BY player_id, games.season ORDER BY game_date, game_id)"""

PLAYER_TEAM_STINTS = f"""
WITH dated AS (
    SELECT game_id, {VALID_DATE} AS played_on FROM ({PADDED_LOGS})
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY row_ord) = 1
),
lines AS (
    SELECT *, row_number() OVER (PARTITION BY player_id, season ORDER BY played_on, game_id) AS game_no,
        row_number() OVER (PARTITION BY player_id, season, team_id ORDER BY played_on, game_id) AS game_for_team
    FROM ({BOX_SCORE_COMPACTION}) JOIN dated USING (game_id)
    WHERE played_on IS NOT NULL
),
stints AS (
    SELECT player_id, season, team_id, min(game_no) AS first_no, min(played_on) AS first_date,
        max(played_on) AS last_date, count(*) AS games, sum(coalesce(poss, 0)) AS poss_sum
    FROM lines GROUP BY player_id, season, team_id, game_no - game_for_team
)
SELECT player_id, season, CAST(row_number() OVER (own ORDER BY first_no) AS INTEGER) AS stint_no, stints.team_id,
    first_date, last_date, games, poss_sum, poss_sum / nullif(sum(poss_sum) OVER own, 0) AS poss_share,
    stints.team_id = player_totals.team_id AS is_totals_team
FROM stints LEFT JOIN player_totals USING (player_id, season)
WINDOW own AS (PARTITION BY player_id, season)"""
