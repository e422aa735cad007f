"""DuckDB SQL equivalents of the jobs in ``games``."""

from rimcast.plans.common_sql import PADDED_ID, VALID_DATE, format_each, finite_or_null
from rimcast.schemas import PLAYER_RATES, TEAM_RATES


def pre_break_games_sql(partition_by: str = "game_id", last_year: int = 2022) -> str:
    """Build a query that keeps the first log row per game (or game and team), if dated October to February."""
    return f"""
    SELECT game_id, team_id, {VALID_DATE} AS game_date, season, row_ord, wl
    FROM (FROM ({PADDED_LOGS}) QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY row_ord) = 1) first_rows
    WHERE regexp_matches(first_rows.game_date, '(?s)^[0-9]{{4}}-(10|11|12|01|02)-.')
        AND first_rows.game_date[:4] BETWEEN '1996' AND '{last_year}'"""


def team_rates_sql(games_query: str) -> str:
    return f"""
    SELECT team_id, season, count(*) AS box_rows, avg(pace) AS pace, avg(oreb_pct) AS oreb_pct
    FROM ({TEAM_BOXES}) JOIN ({games_query}) USING (game_id, team_id) GROUP BY ALL"""


def player_rates_sql(games_query: str) -> str:
    return f"""
    SELECT player_id, season, count(*) AS box_rows, count(DISTINCT team_id) AS teams,
        avg(ts_pct) AS ts_pct, avg(usg_pct) AS usg_pct, avg(pie) AS pie
    FROM ({PLAYER_BOXES}) JOIN ({games_query}) USING (game_id, team_id) GROUP BY ALL"""


PADDED_LOGS = f"SELECT * REPLACE ({PADDED_ID} AS game_id) FROM game_logs"

PLAYER_BOXES = f"""
SELECT * REPLACE ({PADDED_ID} AS game_id, {format_each(finite_or_null("#") + " AS #", PLAYER_RATES)}) FROM player_box_scores"""

TEAM_BOXES = f"""
SELECT * REPLACE ({PADDED_ID} AS game_id, {format_each(finite_or_null("#") + " AS #", TEAM_RATES)}) FROM team_box_scores"""

GAME_SEASONS = f"SELECT game_id, arg_min(season, row_ord) AS season FROM ({PADDED_LOGS}) GROUP BY game_id"

CLEAN_GAME_LOGS = f"SELECT * EXCLUDE (wl) FROM ({pre_break_games_sql()})"

PENDING_GAMES = f"""
FROM (
    SELECT game_id, season, game_date,
        game_id NOT IN (SELECT game_id FROM ({PLAYER_BOXES})) AS needs_players,
        game_id NOT IN (SELECT game_id FROM ({TEAM_BOXES})) AS needs_teams,
        (SELECT count(*) FROM box_payloads WHERE {PADDED_ID} = games.game_id) AS attempts
    FROM ({CLEAN_GAME_LOGS}) games
) WHERE needs_players OR needs_teams"""

TEAM_SEASON_RATES = team_rates_sql(CLEAN_GAME_LOGS)

PLAYER_SEASON_RATES = player_rates_sql(CLEAN_GAME_LOGS)

PLAYER_SEASON_SUMS = f"""
SELECT player_id, season, count(*) AS box_rows, coalesce(sum(poss), 0) AS poss_sum, coalesce(sum(pace), 0) AS pace_sum
FROM ({PLAYER_BOXES}) JOIN ({CLEAN_GAME_LOGS}) USING (game_id, team_id) GROUP BY ALL"""

# Input rows for the approximate quantile and distinct count jobs.
PLAYER_BOXES_BY_SEASON = f"""
SELECT * REPLACE (coalesce(season, 'unknown') AS season)
FROM ({PLAYER_BOXES}) LEFT JOIN ({GAME_SEASONS}) USING (game_id)"""

# Input rows for the opponent-adjusted pace solver, one per game and team.
TEAM_GAME_PACE = f"""
FROM (
    SELECT game_id, team_id, season, avg(pace) AS pace
    FROM ({TEAM_BOXES}) JOIN ({GAME_SEASONS}) USING (game_id) WHERE pace > 0 GROUP BY ALL
) QUALIFY count(*) OVER (PARTITION BY game_id) = 2"""
