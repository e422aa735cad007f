"""DuckDB reference queries for the jobs in ``audits``."""

from rimcast.plans import games_sql
from rimcast.plans.common_sql import VALID_DATE, format_each, finite_or_null
from rimcast.plans.ratings_sql import RATING_TERMS
from rimcast.schemas import PLAYER_COUNTS, TEAM_COUNTS


def _checks_sql(table: str, source_query: str, failure_exprs: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS check_name, count(*) AS n_rows, {expr} AS n_failed FROM ({source_query})"
        for name, expr in failure_exprs.items()
    )


def _totals_checks_sql(table: str, count_columns: tuple[str, ...]) -> str:
    measures = ("gp", "mins", *count_columns)
    failure_exprs = {
        "missing_value": f"count(*) FILTER (list_count([{format_each('#', measures)}]) < {len(measures)})",
        "negative_value": f"count(*) FILTER (least({format_each('#', measures)}) < 0)",
        "part_exceeds_whole": "count(*) FILTER (fgm > fga OR fg3m > fgm OR ftm > fta OR oreb > reb)",
        "points_mismatch": "count(*) FILTER (pts != 2 * fgm + fg3m + ftm)",
    }
    return _checks_sql(
        table,
        f"SELECT * REPLACE ({finite_or_null('mins')} AS mins) FROM {table}",
        failure_exprs,
    )


_PLAYER_BOX_FAILURES = {
    "missing_value": "count(*) FILTER (poss + pace + ts_pct + usg_pct + pie IS NULL AND note IS NULL)",
    "out_of_range": "count(*) FILTER (pace <= 0 OR usg_pct < 0 OR usg_pct > 1)",
    "repeated_key": "count(*) - count(DISTINCT (game_id, player_id))",
}

_TEAM_BOX_FAILURES = {
    "missing_value": "count(*) FILTER (pace + oreb_pct IS NULL)",
    "out_of_range": "count(*) FILTER (pace <= 0 OR oreb_pct < 0 OR oreb_pct > 1)",
    "repeated_key": "count(*) - count(DISTINCT (game_id, team_id))",
}

INPUT_VALIDATION = f"""
{_totals_checks_sql("player_totals", PLAYER_COUNTS)}
UNION ALL {_totals_checks_sql("team_totals", TEAM_COUNTS)}
UNION ALL {_checks_sql("player_box_scores", games_sql.PLAYER_BOXES, _PLAYER_BOX_FAILURES)}
UNION ALL {_checks_sql("team_box_scores", games_sql.TEAM_BOXES, _TEAM_BOX_FAILURES)}"""

GAME_LOG_ANOMALIES = f"""
SELECT game_id, count(*) AS n_rows, count(DISTINCT team_id) AS n_teams, count(DISTINCT season) AS n_seasons,
    count(DISTINCT played) AS n_dates, count(*) - count(played) AS n_bad_dates, min(row_ord) AS first_row_ord
FROM (SELECT *, {VALID_DATE} AS played FROM ({games_sql.PADDED_LOGS}))
GROUP BY game_id HAVING [n_rows, n_teams, n_seasons, n_dates, n_bad_dates] != [2, 2, 1, 1, 0]"""

BOX_SCORE_COVERAGE = f"""
SELECT target, season, fate, count(*) AS n_rows, count(DISTINCT game_id) AS n_games,
    count(*) / sum(count(*)) OVER (PARTITION BY target, season) AS row_share
FROM (
    SELECT target, game_id, coalesce(logged.season, 'unknown') AS season, CASE
        WHEN logged.season IS NULL THEN 'unknown_game'
        WHEN cleaned.team_id IS NULL THEN 'date_filtered'
        WHEN cleaned.team_id != boxes.team_id THEN 'other_team'
        ELSE 'counted'
    END AS fate
    FROM (
        SELECT 'player' AS target, game_id, team_id FROM ({games_sql.PLAYER_BOXES})
        UNION ALL SELECT 'team', game_id, team_id FROM ({games_sql.TEAM_BOXES})
    ) boxes
    LEFT JOIN ({games_sql.GAME_SEASONS}) logged USING (game_id)
    LEFT JOIN ({games_sql.CLEAN_GAME_LOGS}) cleaned USING (game_id)
) GROUP BY target, season, fate"""

RATING_EXCLUSIONS = f"""
SELECT player_id, season, player_name, team_id, CASE
    WHEN (player_id, season) NOT IN (SELECT (player_id, season) FROM ({games_sql.PLAYER_SEASON_SUMS}))
        THEN 'no_box_score'
    WHEN (team_id, season) NOT IN (SELECT (team_id, season) FROM team_totals) THEN 'no_team_totals'
    WHEN (team_id, season) NOT IN (SELECT (team_id, season) FROM ({games_sql.TEAM_SEASON_RATES}))
        THEN 'no_team_box_score'
    WHEN coalesce({finite_or_null("mins")}, 0) <= 0 THEN 'no_minutes'
    WHEN fga = 0 OR fta = 0 THEN 'no_attempts'
    ELSE 'undefined_term'
END AS reason
FROM player_totals LEFT JOIN (SELECT player_id, season, per, ws FROM ({RATING_TERMS})) USING (player_id, season)
WHERE per IS NULL OR ws IS NULL"""

TOTALS_RECONCILIATION = f"""
SELECT team_id, season, coalesce(roster_size, 0) AS players, CAST(coalesce(roster_pts, 0) AS BIGINT) AS player_pts,
    t.pts AS team_pts, team_pts - player_pts AS pts_gap,
    coalesce(roster_mins, 0) / nullif({finite_or_null("t.mins")}, 0) AS mins_ratio,
    CASE
        WHEN t.team_id IS NULL THEN 'no_team_row'
        WHEN roster_size IS NULL THEN 'no_players'
        WHEN team_pts IS NULL THEN 'unknown'
        WHEN pts_gap = 0 THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM team_totals t FULL JOIN (
    SELECT team_id, season, count(*) AS roster_size, sum(pts) AS roster_pts, sum({finite_or_null("mins")}) AS roster_mins
    FROM player_totals GROUP BY ALL
) USING (team_id, season)"""

SEASON_CALENDAR = f"""
SELECT season_year, season, season_year >= 1997 AS stats_expected, season_year != 1999 AS labels_expected,
    (SELECT count(DISTINCT game_id) FROM ({games_sql.PADDED_LOGS}) g WHERE g.season = c.season) AS games,
    (SELECT count(*) FROM player_totals p WHERE p.season = c.season) AS players,
    (SELECT count(DISTINCT player_name) FROM selections s WHERE s.season_year = c.season_year) AS selected_names
FROM (
    SELECT CAST(y AS INTEGER) AS season_year, printf('%d-%02d', y - 1, y % 100) AS season
    FROM range(1996, 2024) years(y)
) c"""
