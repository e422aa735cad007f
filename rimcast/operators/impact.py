"""Estimate each player's effect on points scored and allowed, adjusted for teammates and opponents.

A team's points per 100 possessions in a game are modelled as the league rate, plus the offensive effects of its
players and the defensive effects of its opponents, each weighted by the player's share of the possessions. The effects
are fitted by ridge regression, using conjugate gradients so that player pairs are never materialized.

Players affect each other only if a chain of games links them, so the regression decomposes into connected components.
These are packed into blocks of bounded size, each solved by a single task. A component that is too large for one block
is solved by distributed iteration over all its rows, preconditioned by solving blocks of neighbouring teams.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rimcast.operators.box_scores import get_latest_revisions
from rimcast.operators.games import first_logged
from rimcast.operators.linkage import find_connected_components
from rimcast.operators.numbering import with_running_total
from rimcast.operators.relational import join_with_isolated_shuffle
from rimcast.operators.solver import conjugate_gradients
from rimcast.runtime import broadcast_summary, materialize
from rimcast.schemas import PLAYER_SEASON

RIDGE_PENALTY = 10.0
MAX_BLOCK_TERMS = 200_000

_PLAYERS_ON_COURT = 5
_GAME_TEAM_KEY = ["game_id", "team_id"]
_EFFECT_KEY = [*PLAYER_SEASON, "is_defense"]
_BLOCK_TOLERANCE = 1e-13
_RATINGS_SCHEMA = "player_id long, season string, games long, league_rate double, adj_offense double, adj_defense double"


def compute_adjusted_impact(
    player_box_scores: DataFrame,
    logs: DataFrame,
    games: DataFrame,
    penalty: float = RIDGE_PENALTY,
    block_terms: int = MAX_BLOCK_TERMS,
) -> DataFrame:
    """Estimate, per player-season, the rates an average team would score and allow with the player always on court.

    A game in ``games`` is used only if exactly two teams have both points in ``logs`` and players with possessions.
    ``penalty`` is the L2 regularization strength. ``block_terms`` sets the block size and does not affect the result.
    """
    if not penalty > 0:
        raise ValueError(
            "Without a positive penalty, teammates' effects cannot be told apart"
        )
    valid_games = materialize(
        _get_valid_games(
            get_latest_revisions(player_box_scores).where("poss > 0"), logs, games
        )
    )
    league_rate = F.expr("avg(sides[0].rate + sides[1].rate) / 2 AS league_rate")
    league_rates = broadcast_summary(valid_games.groupBy("season").agg(league_rate))
    blocks = _assign_blocks(valid_games, block_terms)

    def get_games(anchors: DataFrame) -> DataFrame:
        return join_with_isolated_shuffle(
            valid_games, anchors, ["season", "anchor"]
        ).join(league_rates, "season")

    block_games = get_games(blocks.where("block IS NOT NULL")).select(
        "season", "block", "league_rate", "sides"
    )
    ratings = block_games.groupBy("season", "block").applyInArrow(
        lambda block: _rate_block(block, penalty), _RATINGS_SCHEMA
    )
    if (oversized := blocks.where("block IS NULL")).isEmpty():
        return ratings
    return ratings.unionByName(
        _rate_iteratively(get_games(oversized), penalty, block_terms)
    )


def _get_valid_games(
    player_games: DataFrame, logs: DataFrame, games: DataFrame
) -> DataFrame:
    """Return each usable game with its two teams as ``sides`` and its lowest player id as ``anchor``."""
    points = first_logged(
        logs.select(*_GAME_TEAM_KEY, "pts", "row_ord"), both_teams=True
    ).where("pts IS NOT NULL")
    team_games = player_games.groupBy(*_GAME_TEAM_KEY).agg(
        (F.sum("poss") / _PLAYERS_ON_COURT).alias("possessions"),
        F.expr(
            "collect_list(struct(player_id, poss)) FILTER (WHERE player_id IS NOT NULL) AS lines"
        ),
    )
    side = F.expr(
        "struct(team_id, possessions, 100D * pts / possessions AS rate, lines)"
    )
    matchups = (
        team_games.join(points, _GAME_TEAM_KEY)
        .groupBy("game_id")
        .agg(
            F.count("*").alias("n"),
            F.array(F.min(side), F.max(side)).alias("sides"),
            F.min(F.array_min("lines.player_id")).alias("anchor"),
        )
    )
    return (
        matchups.where("n = 2")
        .drop("n")
        .join(games.select("game_id", "season"), "game_id")
    )


def _assign_blocks(valid_games: DataFrame, block_terms: int) -> DataFrame:
    """Assign each season's anchors a ``block``. A connected component shares one, or gets null if it is too large."""
    players = F.expr("concat(sides[0].lines.player_id, sides[1].lines.player_id)")
    player_games = valid_games.select(
        "season", F.col("anchor").alias("one"), F.explode(players).alias("player_id")
    ).dropna()
    edges = player_games.withColumn(
        "other", F.min("one").over(Window.partitionBy(*PLAYER_SEASON))
    )
    term_counts = valid_games.groupBy("season", "anchor").agg(
        F.sum(2 * F.size(players)).alias("terms")
    )
    components = find_connected_components(edges, "season").withColumnRenamed(
        "node", "anchor"
    )
    anchors = materialize(components.join(term_counts, ["season", "anchor"]))
    component_key = ["season", "group"]
    sizes = with_running_total(
        anchors.groupBy(component_key).agg(F.sum("terms").alias("terms")),
        component_key,
        "terms",
        "so_far",
    )
    blocks = sizes.selectExpr(
        *component_key,
        f"IF(terms <= {block_terms}, so_far DIV {block_terms}, NULL) AS block",
    )
    return materialize(
        anchors.join(blocks, component_key).select("season", "anchor", "block")
    )


def _rate_block(block_games: pa.Table, penalty: float) -> pa.Table:
    """Compute ratings for one block of a season's games, assuming its players appear in no other block."""
    sides = block_games["sides"].combine_chunks().flatten()
    stat_lines = sides.field("lines").flatten()
    side_idx = sides.field("lines").value_parent_indices().to_numpy()
    ids, player_idx, game_counts = np.unique(
        stat_lines.field("player_id").to_numpy(),
        return_inverse=True,
        return_counts=True,
    )
    share = np.tile(
        stat_lines.field("poss").to_numpy()
        / sides.field("possessions").to_numpy()[side_idx],
        2,
    )
    # The two sides of a game are adjacent, so flipping the lowest bit of a side's index gives its opponent.
    scorer_idx = np.append(side_idx, side_idx ^ 1)
    effect_idx = np.append(player_idx, player_idx + len(ids))
    season = block_games["season"][0]
    league_rate = block_games["league_rate"][0].as_py()
    residual = np.bincount(
        effect_idx, share * (sides.field("rate").to_numpy() - league_rate)[scorer_idx]
    )
    offense, defense = league_rate + _solve_effects(
        scorer_idx, effect_idx, share, penalty, residual
    ).reshape(2, -1)
    columns = {
        "player_id": ids,
        "season": pa.repeat(season, len(ids)),
        "games": game_counts,
    }
    return pa.table(
        columns
        | {
            "league_rate": [league_rate] * len(ids),
            "adj_offense": offense,
            "adj_defense": defense,
        }
    )


def _rate_iteratively(
    valid_games: DataFrame, penalty: float, block_terms: int
) -> DataFrame:
    """Compute the same ratings as ``_rate_block`` with a distributed solver, for any number of games."""
    sides = valid_games.selectExpr(
        "*", "stack(2, sides[0], sides[1], sides[1], sides[0]) AS (own, opponent)"
    )
    player_games = sides.select(
        "game_id", "season", "league_rate", "own.*", "opponent", F.inline("own.lines")
    )
    unpivot_expr = "stack(2, false, team_id, rate, true, opponent.team_id, opponent.rate) AS (is_defense, scorer, rate)"
    share_expr = "poss / possessions AS share"
    terms = materialize(
        player_games.selectExpr(
            *_GAME_TEAM_KEY, *PLAYER_SEASON, "league_rate", share_expr, unpivot_expr
        )
    )

    effects = terms.groupBy(*_EFFECT_KEY, "league_rate").agg(
        F.count("*").alias("games"),
        F.min("team_id").alias("team_id"),
        F.expr("sum(share * (rate - league_rate)) AS residual"),
        # An effect with too many terms for a block falls back to diagonal (Jacobi) preconditioning.
        (
            F.expr(f"IF(count(*) > {block_terms}, sum(share * share), 0)") + penalty
        ).alias("diagonal"),
    )
    effects = with_running_total(
        effects, ["season", "team_id", *_EFFECT_KEY], "games", "unknown"
    )
    effects = materialize(
        effects.withColumn(
            "block", F.xxhash64("season", F.expr(f"unknown DIV {block_terms}"))
        )
    )
    indexed_terms = join_with_isolated_shuffle(
        terms, effects.select(*_EFFECT_KEY, "unknown", "block", "games"), _EFFECT_KEY
    )
    indexed_terms = materialize(
        indexed_terms.select("game_id", "scorer", "share", "unknown", "block", "games")
    )

    solution = conjugate_gradients(
        effects,
        partial(_apply_normal_matrix, indexed_terms, penalty, block_terms),
        penalty,
    )
    return solution.groupBy(*PLAYER_SEASON, "games", "league_rate").agg(
        F.expr("league_rate + min_by(effect, is_defense) AS adj_offense"),
        F.expr("league_rate + max_by(effect, is_defense) AS adj_defense"),
    )


def _apply_normal_matrix(
    terms: DataFrame, penalty: float, block_terms: int, state: DataFrame
) -> DataFrame:
    # toDF assigns new attribute ids, avoiding ambiguous columns when both sides share lineage.
    grouped_state, grouped_terms = (
        df.toDF(*df.columns).groupBy("block")
        for df in (
            state.select("block", "unknown", "residual", "diagonal"),
            terms.where(f"games <= {block_terms}"),
        )
    )
    preconditioned = materialize(
        grouped_state.cogroup(grouped_terms).applyInPandas(
            _solve_block, "unknown long, scaled double"
        )
    )
    rate_changes = (
        terms.join(preconditioned, "unknown")
        .groupBy("game_id", "scorer")
        .agg(F.expr("sum(share * scaled) AS change"))
    )
    matvec = (
        join_with_isolated_shuffle(terms, rate_changes, ["game_id", "scorer"])
        .groupBy("unknown")
        .agg(F.expr("sum(share * change) AS pull"))
    )
    return (
        state.join(preconditioned, "unknown")
        .join(matvec, "unknown")
        .withColumn("pull", F.expr(f"pull + {penalty}D * scaled"))
    )


def _solve_block(effects: pd.DataFrame, terms: pd.DataFrame) -> pd.DataFrame:
    """Solve for the effects that cancel one block's residuals, holding all other blocks fixed."""
    side_idx = terms.groupby(["game_id", "scorer"]).ngroup().to_numpy()
    share = terms["share"].to_numpy()
    effect_idx = pd.Index(effects["unknown"]).get_indexer(terms["unknown"])
    diagonal = effects["diagonal"].to_numpy()
    return effects[["unknown"]].assign(
        scaled=_solve_effects(
            side_idx, effect_idx, share, diagonal, effects["residual"].to_numpy()
        )
    )


def _solve_effects(
    side: np.ndarray,
    effect: np.ndarray,
    share: np.ndarray,
    diagonal: np.ndarray | float,
    residual: np.ndarray,
) -> np.ndarray:
    """Solve ``(X.T @ X + diag(diagonal)) @ x = residual`` by conjugate gradients.

    ``X`` is the sparse design matrix in COO format, with rows ``side``, columns ``effect`` and values ``share``.
    """
    solution = np.zeros(len(residual))
    direction = residual
    threshold = _BLOCK_TOLERANCE**2 * (residual @ residual)
    if not np.isfinite(threshold):
        raise ArithmeticError("The values are too large to solve for")
    while (squared_norm := residual @ residual) > threshold:
        rate_changes = np.bincount(side, share * direction[effect])
        matvec = (
            np.bincount(effect, share * rate_changes[side], len(residual))
            + diagonal * direction
        )
        step_size = squared_norm / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        direction = residual + (residual @ residual) / squared_norm * direction
    return solution
