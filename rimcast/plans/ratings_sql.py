"""DuckDB SQL equivalents of the jobs in ``ratings``."""

from rimcast.plans import games_sql
from rimcast.plans.common_sql import format_each, finite_or_null, with_ctes
from rimcast.schemas import PLAYER_COUNTS, TEAM_COUNTS

_LEAGUE_SUM_COLUMNS = (
    "gp",
    "fgm",
    "fga",
    "ftm",
    "fta",
    "pf",
    "pts",
    "ast",
    "oreb",
    "reb",
    "tov",
)

_LEAGUE = f"""
SELECT *,
    2 / 3 - (0.5e0 * ast_l / nullif(fgm_l, 0)) / nullif(2 * fgm_l / nullif(ftm_l, 0), 0) AS factor,
    pts_l / nullif(fga_l - oreb_l + tov_l + 0.44e0 * fta_l, 0) AS vop,
    (reb_l - oreb_l) / nullif(reb_l, 0) AS drb_pct,
    pts_l / nullif(fga_l + 0.44e0 * fta_l + tov_l, 0) AS ppp_lg,
    pts_l / nullif(gp_l, 0) AS ppg_lg
FROM (
    SELECT season, count(*) AS teams, {format_each("CAST(sum(coalesce(#, 0)) AS BIGINT) AS #_l", _LEAGUE_SUM_COLUMNS)}, avg(pace) AS pace_l
    FROM known_teams GROUP BY season
)"""

_TERMS = """
SELECT *,
    ast_tm / nullif(fgm_tm, 0) AS r,
    (fg3m + 2 / 3 * ast + (2 - factor * r) * fgm + ftm * (1 - r / 6)
        + vop * (stl - tov + drb_pct * (oreb + blk - fga + fgm) + (1 - drb_pct) * (reb - oreb)
            - 0.44 * (0.44 + 0.56 * drb_pct) * (fta - ftm))
        - pf * (ftm_l - 0.44 * fta_l * vop) / nullif(pf_l, 0)) / mins AS uper,
    uper * pace_l / nullif(pace_tm, 0) AS aper,
    fgm_tm + (1 - (1 - ftm_tm / nullif(fta_tm, 0)) ** 2) * 0.4 * fta_tm AS team_scoring_poss,
    team_scoring_poss / nullif(fga_tm + 0.4 * fta_tm + tov_tm, 0) AS team_play_pct,
    (1 - o) * team_play_pct / nullif((1 - o) * team_play_pct + o * (1 - team_play_pct), 0) AS team_orb_weight,
    5 * mins / nullif(mins_tm, 0) AS m,
    m * 1.14 * (ast_tm - ast) / nullif(fgm_tm, 0) + (1 - m) * (ast_tm * m - ast) / nullif(fgm_tm * m - fgm, 0) AS qast,
    1 - qast * (pts - ftm) / nullif(4 * fga, 0) AS own_credit,
    fgm * own_credit AS fg_part,
    ast * (pts_tm - ftm_tm - pts + ftm) / nullif(4 * (fga_tm - fga), 0) AS ast_part,
    (1 - (1 - ftm / nullif(fta, 0)) ** 2) * 0.4 * fta AS ft_part,
    oreb * team_orb_weight * team_play_pct AS orb_part,
    1 - oreb_tm * team_orb_weight * team_play_pct / nullif(team_scoring_poss, 0) AS orb_keep
FROM operands"""

_RATINGS = """
SELECT *,
    avg(aper) OVER (PARTITION BY season) AS aper_l,
    aper * 15 / nullif(aper_l, 0) AS per,
    (2 * fgm + fg3m) * own_credit AS pprod_fg,
    2 * ast_part * (fgm_tm - fgm + 0.5 * (fg3m_tm - fg3m)) / nullif(fgm_tm - fgm, 0) AS pprod_ast,
    orb_part * pts_tm / nullif(team_scoring_poss, 0) AS pprod_orb,
    (pprod_fg + pprod_ast + ftm) * orb_keep + pprod_orb AS pprod,
    (fg_part + ast_part + ft_part) * orb_keep + orb_part AS sc_poss,
    (fga - fgm) * (1 - 1.07 * o) AS fgx_poss,
    (1 - ftm / nullif(fta, 0)) ** 2 * 0.4 * fta AS ftx_poss,
    sc_poss + fgx_poss + ftx_poss + tov AS tot_poss,
    pprod - 0.92 * ppp_lg * tot_poss AS marginal_offense,
    0.32 * ppg_lg * pace_tm / nullif(pace_l, 0) AS marginal_ppw,
    marginal_offense / nullif(marginal_ppw, 0) AS ws
FROM terms"""


def _known_teams_sql(games_query: str) -> str:
    return f"FROM team_totals JOIN ({games_sql.team_rates_sql(games_query)}) USING (team_id, season)"


def _rating_terms_sql(games_query: str) -> str:
    operands_query = f"""
    SELECT player_id, season, player_name, team_id, box_rows, p.mins, {format_each("CAST(p.# AS DOUBLE) AS #", PLAYER_COUNTS)},
        {finite_or_null("t.mins")} AS mins_tm, {format_each("CAST(t.# AS DOUBLE) AS #_tm", TEAM_COUNTS)},
        t.pace AS pace_tm, t.oreb_pct AS o, league.* EXCLUDE (season)
    FROM player_totals p
    JOIN ({games_sql.player_rates_sql(games_query)}) USING (player_id, season)
    JOIN (SELECT * EXCLUDE (box_rows) FROM known_teams) t USING (team_id, season)
    JOIN league USING (season)
    WHERE isfinite(p.mins) AND p.mins > 0"""
    return with_ctes(
        _RATINGS,
        known_teams=_known_teams_sql(games_query),
        league=_LEAGUE,
        operands=operands_query,
        terms=_TERMS,
    )


RATING_TERMS = _rating_terms_sql(games_sql.CLEAN_GAME_LOGS)

LEAGUE_CONSTANTS = with_ctes(
    _LEAGUE, known_teams=_known_teams_sql(games_sql.CLEAN_GAME_LOGS)
)

PLAYER_RATINGS = f"""
SELECT player_name, player_id, season, per, ws,
    row_number() OVER (ORDER BY ws DESC NULLS LAST, season, player_id) AS ws_rank
FROM ({RATING_TERMS})"""

UNADJUSTED_PER = f"SELECT player_id, season, uper, aper FROM ({RATING_TERMS})"

PLAYER_EFFICIENCY = f"SELECT player_id, season, aper_l, per FROM ({RATING_TERMS})"

MINUTES_WEIGHTED_PER = f"""
SELECT player_id, season, mins,
    sum(aper * mins) OVER seasons / sum(mins) FILTER (aper IS NOT NULL) OVER seasons AS aper_l_weighted,
    aper * 15 / nullif(aper_l_weighted, 0) AS per_weighted, per
FROM ({RATING_TERMS}) WINDOW seasons AS (PARTITION BY season)"""

POSSESSION_PARTS = f"""
SELECT player_id, season, team_scoring_poss, team_play_pct, team_orb_weight,
    qast, own_credit, fg_part, ast_part, ft_part, orb_part, orb_keep
FROM ({RATING_TERMS})"""

POINTS_PRODUCED = f"SELECT player_id, season, pprod_fg, pprod_ast, pprod_orb, pprod FROM ({RATING_TERMS})"

TOTAL_POSSESSIONS = f"SELECT player_id, season, sc_poss, fgx_poss, ftx_poss, tot_poss FROM ({RATING_TERMS})"

WIN_SHARES = f"SELECT player_id, season, marginal_offense, marginal_ppw, ws FROM ({RATING_TERMS})"

RATINGS_ALL_GAMES = f"""
SELECT player_id, season, wide.box_rows, wide.per, wide.ws, usual.per AS default_per, usual.ws AS default_ws
FROM ({_rating_terms_sql(games_sql.pre_break_games_sql("game_id, team_id", 2023))}) wide
LEFT JOIN ({RATING_TERMS}) usual USING (player_id, season)"""
