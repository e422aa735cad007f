"""DuckDB SQL equivalents of the jobs in ``features``."""

from itertools import combinations

from rimcast.plans.common_sql import SEASON_YEAR, format_each, with_ctes
from rimcast.plans.games_sql import (
    CLEAN_GAME_LOGS,
    PADDED_LOGS,
    PLAYER_SEASON_RATES,
    TEAM_SEASON_RATES,
)
from rimcast.plans.labels_sql import name_key_sql
from rimcast.plans.ratings_sql import RATING_TERMS
from rimcast.settings import FEATURES

FEATURE_TABLE = f"""
SELECT season, player_id, player_name, team_id, team_abbreviation, gp, mins, {format_each("#", FEATURES)}
FROM player_totals
JOIN ({PLAYER_SEASON_RATES}) USING (player_id, season)
JOIN (SELECT player_id, season, per, ws FROM ({RATING_TERMS})) USING (player_id, season)"""

_FEATURES_BY_YEAR = f"SELECT *, {SEASON_YEAR} AS season_year FROM ({FEATURE_TABLE})"


def labelled(features_query: str) -> str:
    return f"""
    SELECT *, CAST(
        EXISTS (FROM selections s WHERE s.player_name = f.player_name AND s.season_year = f.season_year) AS INTEGER
    ) AS selected
    FROM (SELECT *, {SEASON_YEAR} AS season_year FROM ({features_query})) f
    QUALIFY player_id = max(player_id) OVER (PARTITION BY player_name, season)"""


TRAINING_TABLE = labelled(FEATURE_TABLE)

DEFENSIVE_FEATURES = with_ctes(
    f"""
    SELECT player_id, season, team_id, oreb, reb - oreb AS dreb, pf,
        {format_each("100 * # / nullif(mins * pace / 48, 0) AS #_per100", ("dreb", "stl", "blk", "pf"))},
        coalesce(team_games, 0) AS team_games, pts_allowed, 100 * pts_allowed / nullif(pace, 0) AS def_rating
    FROM player_totals
    SEMI JOIN ({FEATURE_TABLE}) USING (player_id, season)
    JOIN ({TEAM_SEASON_RATES}) USING (team_id, season)
    LEFT JOIN allowed USING (team_id, season)""",
    sides=f"FROM ({PADDED_LOGS}) QUALIFY row_ord = min(row_ord) OVER (PARTITION BY game_id, team_id)",
    allowed=f"""
    SELECT team_id, season, count(*) AS team_games, avg(conceded) AS pts_allowed
    FROM (
        SELECT game_id, team_id, sum(pts) OVER game - pts AS conceded FROM sides WINDOW game AS (PARTITION BY game_id)
        QUALIFY count(*) OVER game = 2 AND count(pts) OVER game = 2
    ) JOIN (SELECT game_id, season FROM ({CLEAN_GAME_LOGS})) USING (game_id)
    GROUP BY ALL""",
)

TRAINING_TABLE_FOLDED_NAMES = with_ctes(
    """
    SELECT *, CAST(
        EXISTS (FROM chosen c WHERE c.name_key = k.name_key AND c.season_year = k.season_year) AS INTEGER
    ) AS selected
    FROM keyed k WHERE season_year IN (SELECT season_year FROM selections)""",
    keyed=f"""
    SELECT player_id, season, season_year, player_name, {name_key_sql("player_name")} AS name_key
    FROM ({_FEATURES_BY_YEAR})""",
    chosen=f"SELECT season_year, {name_key_sql('player_name')} AS name_key FROM selections",
)

FEATURE_VECTORS = f"""
SELECT player_id, season, {format_each("coalesce(CAST(t.# AS DOUBLE), 0) AS #", FEATURES)},
    CAST(12 - list_count([{format_each("t.#", FEATURES)}]) AS INTEGER) AS n_filled, selected, season = '2022-23' AS held_out
FROM ({TRAINING_TABLE}) t"""

_Z_SCORE = "CASE WHEN min(#) OVER w = max(#) OVER w THEN 0 ELSE (# - avg(#) OVER w) / stddev_pop(#) OVER w END AS z_#"

STANDARDIZED_FEATURES = f"""
SELECT player_id, season, {format_each(_Z_SCORE, FEATURES)} FROM ({FEATURE_VECTORS}) WINDOW w AS (PARTITION BY season)"""

FEATURE_CORRELATIONS = with_ctes(
    " UNION ALL ".join(
        f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_rows,
            CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS pearson FROM past"""
        for a, b in combinations((*FEATURES, "selected"), 2)
    ),
    past=f"FROM ({FEATURE_VECTORS}) WHERE NOT held_out",
)

FEATURE_DRIFT = f"""
SELECT feature, n_current, n_past, max(abs(current_up_to / n_current - past_up_to / n_past)) AS distance,
    count(*) FILTER (held_out AND amount < lowest) AS n_below,
    count(*) FILTER (held_out AND amount > highest) AS n_above
FROM (
    SELECT *, count(*) FILTER (held_out) OVER whole AS n_current, count(*) FILTER (NOT held_out) OVER whole AS n_past,
        count(*) FILTER (held_out) OVER up_to AS current_up_to, count(*) FILTER (NOT held_out) OVER up_to AS past_up_to,
        min(amount) FILTER (NOT held_out) OVER whole AS lowest, max(amount) FILTER (NOT held_out) OVER whole AS highest
    FROM (
        SELECT held_out, unnest({list(FEATURES)}) AS feature, unnest([{format_each("round(#, 9)", FEATURES)}]) AS amount
        FROM ({FEATURE_VECTORS})
    )
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY amount)
) GROUP BY ALL"""

SELECTION_FEATURE_PROFILE = f"""
SELECT held_out, selected, feature, count(*) AS n_rows, avg(amount) AS mean_value, stddev_pop(amount) AS sd_value,
    min(amount) AS min_value, median(amount) AS median_value, max(amount) AS max_value
FROM (
    SELECT held_out, selected, unnest({list(FEATURES)}) AS feature, unnest([{format_each("#", FEATURES)}]) AS amount
    FROM ({FEATURE_VECTORS})
) GROUP BY ALL"""

RULE_BASELINE_METRICS = f"""
SELECT season, metric, count(*) AS n_rows, n_selected, count(*) FILTER (selected = 1 AND place <= n_selected) AS hits,
    hits / n_selected AS recall_score, 1 - 2 * (n_selected - hits) / n_rows AS accuracy
FROM (
    SELECT *, CAST(sum(selected) OVER (PARTITION BY season, metric) AS BIGINT) AS n_selected,
        row_number() OVER (PARTITION BY season, metric ORDER BY amount DESC NULLS LAST, player_id) AS place
    FROM (SELECT *, unnest(['pts', 'per', 'ws']) AS metric, unnest([pts, per, ws]) AS amount FROM ({TRAINING_TABLE}))
) WHERE n_selected > 0 GROUP BY season, metric, n_selected"""
