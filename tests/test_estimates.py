"""Compare approximate and iterative jobs with exact reference results."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rimcast import schemas
from rimcast.operators import impact, sketches
from rimcast.operators.linkage import find_connected_components
from rimcast.plans import games, games_sql, maintenance_sql
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    solve_pace,
)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_adjusted_pace_matches_dense_solver(spark, folder):
    expected = solve_pace(
        collect_sorted_rows(run_sql(folder, games_sql.TEAM_GAME_PACE))
    )
    assert_same_rows(
        collect_sorted_rows(games.opponent_adjusted_pace(spark, folder)), expected
    )


def solve_impact(box_rows, points, penalty=10):
    """Fit a dense ridge regression to (season, game, team, player, poss) rows and points keyed by (game, team)."""
    games_by_season = defaultdict(lambda: defaultdict(lambda: defaultdict(dict)))
    for season, game, team, player, poss in box_rows:
        if points.get((game, team)) is not None:
            games_by_season[season][game][team][player] = poss
    for season, season_games in games_by_season.items():
        matchups = [
            (game, team, *(set(teams) - {team}))
            for game, teams in season_games.items()
            for team in teams
        ]
        matchups = [matchup for matchup in matchups if len(matchup) == 3]
        games_played = Counter(
            player for game, team, _ in matchups for player in season_games[game][team]
        )
        player_index = {player: i for i, player in enumerate(games_played)}
        poss_shares = np.zeros((len(matchups), 2, len(games_played)))
        for row, (game, *teams) in enumerate(matchups):
            for side, poss_by_player in enumerate(
                season_games[game][team] for team in teams
            ):
                poss_shares[row, side, list(map(player_index.get, poss_by_player))] = (
                    np.divide(
                        list(poss_by_player.values()), sum(poss_by_player.values()) / 5
                    )
                )
        ratings = np.array(
            [
                500 * points[game, team] / sum(season_games[game][team].values())
                for game, team, _ in matchups
            ]
        )
        design_matrix = poss_shares.reshape(len(matchups), 2 * len(games_played))
        league_mean = ratings.sum() / max(len(matchups), 1)
        effects = np.linalg.solve(
            design_matrix.T @ design_matrix + penalty * np.eye(2 * len(games_played)),
            design_matrix.T @ (ratings - league_mean),
        )
        for player, offense, defense in zip(
            games_played, *(league_mean + effects.reshape(2, len(games_played)))
        ):
            yield player, season, games_played[player], league_mean, offense, defense


def test_adjusted_impact_matches_dense_solver(spark, folder):
    box_query = f"""
    SELECT games.season, game_id, boxes.team_id, player_id, poss
    FROM ({maintenance_sql.BOX_SCORE_COMPACTION}) boxes JOIN ({games_sql.CLEAN_GAME_LOGS}) games USING (game_id)
    WHERE poss > 0"""
    points_query = f"SELECT game_id, team_id, first(pts ORDER BY row_ord) FROM ({games_sql.PADDED_LOGS}) GROUP BY ALL"
    points = {
        (game, team): pts
        for game, team, pts in collect_sorted_rows(run_sql(folder, points_query))
    }
    expected = list(
        solve_impact(collect_sorted_rows(run_sql(folder, box_query)), points)
    )
    assert expected
    assert_same_rows(
        collect_sorted_rows(games.player_adjusted_impact(spark, folder)), expected
    )


def test_adjusted_impact_matches_dense_solver_when_season_and_player_exceed_block_size(
    spark,
):
    game_ids = [f"{game:010d}" for game in range(4)]
    box_rows = [("s", game, 1, 1, 50.0) for game in game_ids]
    box_rows += [("s", game, 2, 2 + i // 2, 60.0) for i, game in enumerate(game_ids)]
    points = {
        (game, team): 7 * i + team for i, game in enumerate(game_ids) for team in (1, 2)
    }
    box_scores_df = make_df(
        spark, schemas.PLAYER_BOX_SCORES, [row[1:] for row in box_rows]
    )
    logs_df = make_df(
        spark,
        schemas.GAME_LOGS,
        [(0, *game_team, None, "s", None, pts) for game_team, pts in points.items()],
    )
    impact_df = impact.compute_adjusted_impact(
        box_scores_df, logs_df, logs_df.where("team_id = 1"), penalty=3, block_terms=3
    )
    assert_same_rows(
        collect_sorted_rows(impact_df), list(solve_impact(box_rows, points, penalty=3))
    )


@pytest.mark.parametrize(
    "long_circuit", [0, 12], ids=["all fit a block", "one does not"]
)
def test_only_components_exceeding_block_size_use_iterative_solver(
    spark, monkeypatch, long_circuit
):
    def solver_spy(unknowns, *args, solve=impact.conjugate_gradients):
        iterative_player_ids.update(row.player_id for row in unknowns.collect())
        return solve(unknowns, *args)

    # Team 0 uses a different roster against each opponent, so the components are disconnected.
    box_rows = [
        (
            "s",
            f"{100 * component + game:010d}",
            team,
            10 * component + 2 * bool(team) + i,
            20.0 + i * (game + component),
        )
        for component, n_games in enumerate([3, 4, 2, 5, long_circuit], 1)
        for game in range(n_games)
        for team in (0, component)
        for i in range(1 if n_games > 5 else 2)
    ]
    points = {row[1:3]: 80 + 7 * i % 31 for i, row in enumerate(box_rows)}
    iterative_player_ids = set()
    box_scores_df = make_df(
        spark, schemas.PLAYER_BOX_SCORES, [row[1:] for row in box_rows]
    )
    logs_df = make_df(
        spark,
        schemas.GAME_LOGS,
        [(0, *game_team, None, "s", None, pts) for game_team, pts in points.items()],
    )
    monkeypatch.setattr(impact, "conjugate_gradients", solver_spy)
    impact_df = impact.compute_adjusted_impact(
        box_scores_df, logs_df, logs_df.where("team_id = 0"), block_terms=44
    )
    assert_same_rows(
        collect_sorted_rows(impact_df), list(solve_impact(box_rows, points))
    )
    assert iterative_player_ids == ({50, 52} if long_circuit else set())


def test_connected_components_are_transitive_within_each_season(spark):
    edges = [("a", node, node + 1) for node in range(20) if node != 7] + [
        ("b", 7, 8),
        ("b", 9, 9),
    ]
    edges_df = make_df(
        spark, {"season": "string", "one": "bigint", "other": "bigint"}, edges
    )
    components = defaultdict(list)
    for season, node, component in sorted(
        find_connected_components(edges_df, "season").collect()
    ):
        components[season, component].append(node)
    assert list(components.values()) == [
        list(range(8)),
        list(range(8, 21)),
        [7, 8],
        [9],
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    box_scores = run_sql(folder, games_sql.PLAYER_BOXES_BY_SEASON).to_pandas()
    grouped_values = (
        box_scores.melt("season", list(sketches.RATE_METRICS))
        .dropna()
        .groupby(["season", "variable"])["value"]
    )
    estimates = games.approx_rate_quantiles(spark, folder).collect()
    assert {
        (row.season, row.metric): row.n_values for row in estimates
    } == grouped_values.size().to_dict()
    for row in estimates:
        group = grouped_values.get_group((row.season, row.metric)).to_numpy()
        for name, probability in sketches.QUANTILES.items():
            assert row[name] in group
            assert np.sum(group < row[name]) <= (probability + 0.002) * len(group) + 1
            assert np.sum(group <= row[name]) >= (probability - 0.002) * len(group) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    groups = defaultdict(list)
    box_scores = run_sql(folder, games_sql.PLAYER_BOXES_BY_SEASON)
    for team, season, player, game in collect_sorted_rows(
        box_scores, "team_id", "season", "player_id", "game_id"
    ):
        for group in (("team", str(team)), ("season", season), ("all", "all")):
            groups[group].append((player, game))
    estimates = games.approx_distinct_players(spark, folder).collect()
    assert len(estimates) == len(groups)
    for kind, key, n_rows, *counts in estimates:
        assert n_rows == len(groups[kind, key])
        assert counts == pytest.approx(
            [len(set(column)) for column in zip(*groups[kind, key])], rel=0.05, abs=3
        )


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    box_scores_df = spark.range(100_000).selectExpr(
        "string(id DIV 2) AS game_id", "id % 3 AS team_id", "id AS player_id"
    )
    seasons_df = make_df(spark, {"game_id": "string", "season": "string"}, [])
    baseline_counts, counts_with_duplicates = (
        collect_sorted_rows(
            sketches.estimate_distinct_counts(df, seasons_df),
            "group_kind",
            "group_key",
            "players",
            "games",
        )
        for df in (
            box_scores_df,
            box_scores_df.union(box_scores_df).repartition(5, F.hash("player_id")),
        )
    )
    assert baseline_counts == counts_with_duplicates
    assert baseline_counts[0] == (
        "all",
        "all",
        pytest.approx(100_000, rel=0.05),
        pytest.approx(50_000, rel=0.05),
    )
