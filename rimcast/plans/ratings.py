"""Jobs that compute player ratings and their intermediate metrics."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast import schemas
from rimcast.operators import rates, ratings
from rimcast.operators.numbering import with_row_number
from rimcast.operators.relational import flag_matches
from rimcast.plans.games import team_season_rates
from rimcast.plans.league import League
from rimcast.runtime import (
    broadcast_keys,
    materialize,
    resolve_output_dir,
    run_concurrently,
)
from rimcast.schemas import PLAYER_SEASON
from rimcast.settings import DEFAULTS, Settings
from rimcast.sources import tables
from rimcast.sources.exports import write_csv


def player_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute efficiency (PER) and win shares for each player-season, and write them to CSV ranked by win shares.

    Nothing is written if an input has null keys or a player or team has duplicate totals for a season.
    """
    league = League(spark, data_dir, settings)
    _, ranked = run_concurrently(
        [partial(_validate_inputs, league), partial(ranked_ratings, league)]
    )
    write_csv(
        ranked.drop("ws_rank"),
        f"{resolve_output_dir(spark, output_dir)}/player_ratings.csv",
    )
    return ranked


def ranked_ratings(league: League) -> DataFrame:
    """Return the league's ratings sorted by descending win shares, with the row number in ``ws_rank``."""
    rated_players = league.rated("player_name", *PLAYER_SEASON)
    return with_row_number(
        rated_players, [F.desc_nulls_last("ws"), "season", "player_id"], "ws_rank"
    )


def _validate_inputs(league: League) -> None:
    null_keys = [
        tables.find_null_keys(league[table], table) for table in schemas.RATING_INPUTS
    ]
    duplicate_keys = [
        tables.find_duplicate_keys(league[table], table)
        for table in (schemas.PLAYER_TOTALS, schemas.TEAM_TOTALS)
    ]
    tables.raise_on_violations(null_keys + duplicate_keys)


def league_constants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each season's league totals and rating constants, such as the value of a possession."""
    totals = tables.read_table(spark, data_dir, schemas.TEAM_TOTALS)
    return ratings.compute_league_constants(
        ratings.build_team_seasons(totals, team_season_rates(spark, data_dir, settings))
    )


def unadjusted_per(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute unadjusted and pace-adjusted per-minute efficiency for each player-season."""
    return League(spark, data_dir, settings).rating_terms.select(
        *PLAYER_SEASON, "uper", "aper"
    )


def player_efficiency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute PER: pace-adjusted per-minute efficiency, normalized to a mean of 15 in each season."""
    terms = League(spark, data_dir, settings).rating_terms
    return ratings.with_per(terms.select(*PLAYER_SEASON, "aper")).select(
        *PLAYER_SEASON, "aper_l", "per"
    )


def minutes_weighted_per(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare default PER with PER normalized by a minutes-weighted mean, which is robust to low-minute outliers."""
    default_per = ratings.with_per(
        League(spark, data_dir, settings).rating_terms.select(
            *PLAYER_SEASON, "mins", "aper"
        )
    )
    weighted_per = ratings.rescale_efficiency(
        default_per, "aper_l_weighted", "per_weighted", weight="mins"
    )
    return weighted_per.select(
        *PLAYER_SEASON, "mins", "aper_l_weighted", "per_weighted", "per"
    )


def possession_parts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each player-season's scoring possessions into field goals, assists, free throws and rebounds."""
    team_terms = ("team_scoring_poss", "team_play_pct", "team_orb_weight")
    component_terms = (
        "qast",
        "own_credit",
        "fg_part",
        "ast_part",
        "ft_part",
        "orb_part",
        "orb_keep",
    )
    return League(spark, data_dir, settings).rating_terms.select(
        *PLAYER_SEASON, *team_terms, *component_terms
    )


def points_produced(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute points produced, the share of the team's points credited to each player-season."""
    return League(spark, data_dir, settings).rating_terms.select(
        *PLAYER_SEASON, *ratings.POINTS_PRODUCED
    )


def total_possessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the possessions that each player-season used through scores, misses and turnovers."""
    return League(spark, data_dir, settings).rating_terms.select(
        *PLAYER_SEASON, *ratings.POSSESSIONS_USED
    )


def win_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each player-season's win shares as marginal offense divided by marginal points per win."""
    terms = League(spark, data_dir, settings).rating_terms
    return terms.select(*PLAYER_SEASON, "marginal_offense", "marginal_ppw", "ws")


def ratings_all_games(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ratings from both teams' box scores up to the last season's break, alongside the default ratings.

    The default game window keeps one team per game and stops mid-season, at the end of a calendar year.
    """
    last_year = max(settings.window.last_year, settings.seasons.years[-1])
    full_settings = replace(
        settings, window=replace(settings.window, both_teams=True, last_year=last_year)
    )
    full_league = League(spark, data_dir, full_settings)
    default_league = League(spark, data_dir, settings)

    # The default games are a subset of the full set, so one scan of the player box scores covers both.
    flagged_games = flag_matches(
        full_league.games, default_league.games, ["row_ord"], "by_default"
    )
    games = broadcast_keys(flagged_games, full_league.games.count())
    grouped_box_scores = rates.join_eligible_games(
        full_league[schemas.PLAYER_BOX_SCORES], games
    ).groupBy(*PLAYER_SEASON)
    player_seasons = materialize(
        grouped_box_scores.agg(
            F.count("*").alias("box_rows"), F.max("by_default").alias("by_default")
        )
    )
    full_ratings, default_ratings = run_concurrently(
        [
            partial(
                full_league.rated_among, player_seasons, *PLAYER_SEASON, "box_rows"
            ),
            partial(
                default_league.rated_among,
                player_seasons.filter("by_default"),
                *PLAYER_SEASON,
            ),
        ]
    )
    return full_ratings.join(
        default_ratings.withColumnsRenamed({"per": "default_per", "ws": "default_ws"}),
        PLAYER_SEASON,
        "left",
    )
