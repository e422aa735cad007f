"""Hollinger's player efficiency rating (PER) and offensive win shares based on Oliver's formulas.

Each player-season is joined once to its team and league statistics, and all terms are derived as columns
of that row. In the formulas, unsuffixed names are player season totals, ``_tm`` marks team values and ``_l``
league values. A null operand or a zero divisor makes the term null without dropping the row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.functions.numbers import finite_or_null_columns, finite_or_null
from rimcast.operators.relational import (
    with_derived_columns,
    join_with_isolated_shuffle,
    join_preferring_left,
)
from rimcast.runtime import broadcast_summary, materialize
from rimcast.schemas import PLAYER_SEASON, TEAM_COUNTS, TEAM_SEASON

AVERAGE_PER = 15

LEAGUE_SUM_COLUMNS = (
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

# The D suffix marks a double literal; without it Spark SQL would use decimal arithmetic.
LEAGUE_CONSTANTS = {
    "factor": "2 / 3 - try_divide(try_divide(0.5D * ast_l, fgm_l), try_divide(2D * fgm_l, ftm_l))",
    "vop": "try_divide(pts_l, fga_l - oreb_l + tov_l + 0.44D * fta_l)",
    "drb_pct": "try_divide(reb_l - oreb_l, reb_l)",
    "ppp_lg": "try_divide(pts_l, fga_l + 0.44D * fta_l + tov_l)",
    "ppg_lg": "try_divide(pts_l, gp_l)",
}

# Terms that all players of a team share, computed once per team and season.
TEAM_TERMS = {
    "assisted_share": "try_divide(ast_tm, fgm_tm)",
    "foul_cost": "try_divide(ftm_l - 0.44D * fta_l * vop, pf_l)",
    "pace_adjustment": "try_divide(pace_l, pace_tm)",
    "team_scoring_poss": "fgm_tm + (1 - pow(1 - try_divide(ftm_tm, fta_tm), 2)) * 0.4D * fta_tm",
    "team_play_pct": "try_divide(team_scoring_poss, fga_tm + 0.4D * fta_tm + tov_tm)",
    "team_orb_weight": """try_divide(
        (1 - oreb_pct_tm) * team_play_pct,
        (1 - oreb_pct_tm) * team_play_pct + oreb_pct_tm * (1 - team_play_pct))""",
    "orb_keep": "1 - try_divide(oreb_tm * team_orb_weight * team_play_pct, team_scoring_poss)",
    "marginal_ppw": "try_divide(0.32D * ppg_lg * pace_tm, pace_l)",
}

# Per-minute efficiency: points created, plus the value of net possessions gained, minus the cost of fouls.
EFFICIENCY = {
    "scoring_value": "fg3m + 2 / 3 * ast + (2 - factor * assisted_share) * fgm + ftm * (1 - assisted_share / 6)",
    "net_possessions": """stl - tov + drb_pct * (oreb + blk - fga + fgm) + (1 - drb_pct) * (reb - oreb)
        - 0.44D * (0.44D + 0.56D * drb_pct) * (fta - ftm)""",
    "uper": "try_divide(scoring_value + vop * net_possessions - pf * foul_cost, mins)",
    "aper": "uper * pace_adjustment",
}

# The player's credit for scoring possessions; qast estimates the share of their field goals that were assisted.
POSSESSION_PARTS = {
    "floor_share": "try_divide(5 * mins, mins_tm)",
    "qast": """try_divide(floor_share * 1.14D * (ast_tm - ast), fgm_tm)
        + try_divide((1 - floor_share) * (ast_tm * floor_share - ast), fgm_tm * floor_share - fgm)""",
    "own_credit": "1 - try_divide(qast * (pts - ftm), 4D * fga)",
    "empty_trip_share": "pow(1 - try_divide(ftm, fta), 2)",
    "fg_part": "fgm * own_credit",
    "ast_part": "ast * try_divide(pts_tm - ftm_tm - pts + ftm, 4D * (fga_tm - fga))",
    "ft_part": "(1 - empty_trip_share) * 0.4D * fta",
    "orb_part": "oreb * team_orb_weight * team_play_pct",
}

POINTS_PRODUCED = {
    "pprod_fg": "(2D * fgm + fg3m) * own_credit",
    "pprod_ast": "try_divide(2 * ast_part * (fgm_tm - fgm + 0.5D * (fg3m_tm - fg3m)), fgm_tm - fgm)",
    "pprod_orb": "try_divide(orb_part * pts_tm, team_scoring_poss)",
    "pprod": "(pprod_fg + pprod_ast + ftm) * orb_keep + pprod_orb",
}

POSSESSIONS_USED = {
    "sc_poss": "(fg_part + ast_part + ft_part) * orb_keep + orb_part",
    "fgx_poss": "(fga - fgm) * (1 - 1.07D * oreb_pct_tm)",
    "ftx_poss": "empty_trip_share * 0.4D * fta",
    "tot_poss": "sc_poss + fgx_poss + ftx_poss + tov",
}

WIN_SHARES = {
    "marginal_offense": "pprod - 0.92D * ppp_lg * tot_poss",
    "ws": "try_divide(marginal_offense, marginal_ppw)",
}

PLAYER_TERMS = (
    EFFICIENCY | POSSESSION_PARTS | POINTS_PRODUCED | POSSESSIONS_USED | WIN_SHARES
)


def build_team_seasons(team_totals: DataFrame, team_rates: DataFrame) -> DataFrame:
    """Return the team-seasons with both totals and box scores. League aggregates include only these."""
    return team_totals.withColumn("mins", finite_or_null("mins")).join(
        team_rates.drop("box_rows"), TEAM_SEASON
    )


def compute_league_constants(teams: DataFrame) -> DataFrame:
    """Compute each season's league totals, mean pace and the five constants used by the two ratings."""
    sums = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}_l") for name in LEAGUE_SUM_COLUMNS
    ]
    totals = teams.groupBy("season").agg(
        F.count("*").alias("teams"), *sums, F.avg("pace").alias("pace_l")
    )
    return with_derived_columns(totals, LEAGUE_CONSTANTS)


def team_context(teams: DataFrame) -> DataFrame:
    """Build the team and league inputs to the player formulas from the output of ``build_team_seasons``."""
    teams = materialize(teams)
    league = broadcast_summary(compute_league_constants(teams).drop("teams"))
    suffixed_cols = [
        f"{name} AS {name}_tm" for name in ("mins", "pace", "oreb_pct", *TEAM_COUNTS)
    ]
    return with_derived_columns(
        teams.selectExpr(*TEAM_SEASON, *suffixed_cols).join(league, "season"),
        TEAM_TERMS,
    )


def get_qualified_players(
    player_totals: DataFrame, player_rates: DataFrame, teams: DataFrame
) -> DataFrame:
    """Join the three tables, keeping the player-seasons with positive minutes, box scores and a known team."""
    players = join_preferring_left(
        player_totals.filter(finite_or_null("mins") > 0), player_rates, PLAYER_SEASON
    )
    return join_with_isolated_shuffle(players, teams, TEAM_SEASON)


def rating_terms(
    player_totals: DataFrame, player_rates: DataFrame, context: DataFrame
) -> DataFrame:
    """Compute ``aper``, ``ws`` and their intermediate terms for the rows from ``get_qualified_players``.

    Spark prunes any terms that the caller's selection does not need.
    """
    terms = with_derived_columns(
        get_qualified_players(player_totals, player_rates, context), PLAYER_TERMS
    )
    return terms.withColumns(finite_or_null_columns(["aper", "ws"]))


def with_per(terms: DataFrame) -> DataFrame:
    """Add ``per``: ``aper`` rescaled so that each season's mean, ``aper_l``, becomes 15.

    ``terms`` is checkpointed because it is read twice, so pass only the columns that are needed.
    """
    return rescale_efficiency(materialize(terms), "aper_l", "per")


def rescale_efficiency(
    terms: DataFrame, mean_col: str, output_col: str, weight: str | None = None
) -> DataFrame:
    """Add each season's mean ``aper``, optionally weighted by ``weight``, and the rating normalized by that mean."""
    mean_expr = (
        f"try_divide(sum(aper * {weight}), sum({weight}))" if weight else "avg(aper)"
    )
    season_means = (
        terms.filter("aper IS NOT NULL")
        .groupBy("season")
        .agg(F.expr(mean_expr).alias(mean_col))
    )
    joined = terms.join(broadcast_summary(season_means), "season", "left")
    return with_derived_columns(
        joined, {output_col: f"try_divide(aper * {AVERAGE_PER}, {mean_col})"}
    )
