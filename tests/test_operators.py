"""Test the distributed operators against brute force on small tables with hot keys, ties and duplicates."""

import itertools
import math
import random
import statistics as plain_statistics
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from rimcast import schemas
from rimcast.operators import neighbours, numbering, pace, relational, statistics
from rimcast.operators.box_scores import get_latest_revisions
from rimcast.operators.leaf_search import find_nearest_pairs
from rimcast.operators.neighbours import SearchSpace, find_nearest_neighbours
from rimcast.operators.running import with_running_means
from rimcast.operators.spelling import find_similar_spellings
from tests.support import assert_same_rows, make_df, collect_sorted_rows, solve_pace


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small test inputs span multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_deduplication_keeps_one_entire_row_per_key(spark):
    schema = {"value": "string", "key": "string", "version": "int"}
    df = make_df(
        spark,
        schema,
        [("old", "a", 1), (None, "a", 2), ("unversioned", "a", None), ("x", None, 1)],
    )
    assert_same_rows(
        collect_sorted_rows(relational.last_per_key(df, ["key"], ["version"])),
        [(None, "a", 2), ("x", None, 1)],
    )
    first_df = relational.first_per_key(
        df, ["key"], ["version"], F.count("*").alias("copies")
    )
    assert_same_rows(
        collect_sorted_rows(first_df),
        [("unversioned", "a", None, 3), ("x", None, 1, 1)],
    )


@pytest.mark.parametrize(
    "values", [["team_id", "poss"], ["pie"], ["usg_pct", "team_id"]], ids="+".join
)
def test_latest_revision_is_independent_of_selected_columns(spark, values):
    rng = random.Random(1)
    rates = [None, math.nan, -1.0, 0.0, 2.0]
    keys = [[None, *map(str, range(20))], [None, 7, 8], [None, *range(20)]]
    choices = [
        *keys,
        *[rates] * len(schemas.PLAYER_RATES),
        [None],
        [None, datetime(2000, 1, 1), datetime(2000, 1, 2)],
    ]
    box_scores_df = make_df(
        spark,
        schemas.PLAYER_BOX_SCORES,
        [tuple(map(rng.choice, choices)) for _ in range(1500)],
    )
    projected_df = get_latest_revisions(box_scores_df, values=values)
    assert collect_sorted_rows(projected_df) == collect_sorted_rows(
        get_latest_revisions(box_scores_df), "game_id", "player_id", *values, "copies"
    )


def test_joins_and_unions_align_columns_by_name(spark):
    left_df = make_df(
        spark, {"id": "int", "team": "string"}, [(1, "left"), (2, "alone")]
    )
    right_df = make_df(
        spark, {"team": "string", "id": "int", "pie": "double"}, [("right", 1, 0.5)]
    )
    assert collect_sorted_rows(
        relational.join_preferring_left(left_df, right_df, ["id"])
    ) == [(1, "left", 0.5)]
    union_df = relational.union_by_name([left_df, right_df])
    assert_same_rows(
        collect_sorted_rows(union_df),
        [(1, "left", None), (2, "alone", None), (1, "right", 0.5)],
    )
    flagged_df = relational.flag_matches(
        left_df, right_df.union(right_df), ["id"], "found"
    )
    assert collect_sorted_rows(flagged_df, "id", "found") == [(1, True), (2, False)]


@pytest.mark.parametrize("size", [0, 1, 2000])
def test_rows_are_numbered_across_partitions(spark, many_partitions, size):
    rng = random.Random(size)
    rows = [
        (key, rng.choice([0, 0, rng.randrange(50)]))
        for key in rng.sample(range(size), size)
    ]
    numbered_df = numbering.with_row_number(
        make_df(spark, {"id": "int", "score": "int"}, rows),
        [F.desc("score"), "id"],
        "n",
        7,
    )
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(
            sorted(rows, key=lambda row: (-row[1], row[0])), 7
        )
    ]
    assert [tuple(row) for row in numbered_df.collect()] == expected


@pytest.mark.parametrize("weight", [None, "weight"])
def test_ranks_restart_in_groups_that_span_partitions(spark, many_partitions, weight):
    rng = random.Random(2)
    rows = sorted(
        (rng.choice("aaaabcd"), key, rng.randint(1, 4) if weight else 1)
        for key in range(1000)
    )
    df = make_df(spark, {"group": "string", "id": "int", "weight": "int"}, rows)
    expected = []
    for _, group in itertools.groupby(rows, key=lambda row: row[0]):
        group = list(group)
        expected += zip(
            (row[1] for row in group), itertools.accumulate(row[2] for row in group)
        )
    assert_same_rows(
        collect_sorted_rows(
            numbering.rank_within_groups(df, ["group"], ["id"], "rank", weight),
            "id",
            "rank",
        ),
        expected,
    )


@pytest.mark.parametrize("piece_rows", [1, 7, 10_000])
def test_running_means_are_independent_of_chunk_size(spark, piece_rows):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 0, 1, rng.randrange(40)]), step, rng.uniform(-1, 1))
        for step in range(400)
    ]
    df = make_df(
        spark,
        {"player": "int", "step": "int", "pie": "double"},
        rng.sample(rows, len(rows)),
    )
    history, expected = defaultdict(list), []
    for player, step, pie in rows:
        history[player].append(pie)
        expected.append(
            (
                player,
                step,
                pie,
                len(history[player]),
                np.mean(history[player][-5:]),
                np.mean(history[player]),
            )
        )
    assert_same_rows(
        collect_sorted_rows(
            with_running_means(df, ["player"], ["step"], "pie", 5, piece_rows)
        ),
        expected,
    )


def test_medians_are_exact(spark, many_partitions):
    rng = random.Random(4)
    groups = {
        "one": [3.0],
        "two": [1.0, 4.0],
        "halves": [0.0, 9.0] * 5000,
        "odd": [rng.lognormvariate(0, 2) for _ in range(60_001)],
        "even": [rng.gauss(0, 1) for _ in range(40_000)],
        "ties": [float(rng.randrange(3)) for _ in range(9000)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    summary_df = statistics.describe(
        make_df(spark, {"name": "string", "value": "double"}, rows).repartition(5),
        ["name"],
    )
    expected = [
        (
            name,
            len(values),
            np.mean(values),
            np.std(values),
            min(values),
            plain_statistics.median(values),
            max(values),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(collect_sorted_rows(summary_df), expected)


def test_z_scores_use_population_stddev_per_group(spark):
    rows = [("a", 1.0, 0.1), ("a", 2.0, 0.1), ("a", 3.0, 0.1), ("b", 5.0, 0.0)]
    standardized_df = statistics.standardize(
        make_df(spark, {"g": "string", "x": "double", "y": "double"}, rows),
        ["x", "y"],
        "g",
    )
    z_score = math.sqrt(1.5)
    expected = [
        ("a", -z_score, 0.0),
        ("a", 0.0, 0.0),
        ("a", z_score, 0.0),
        ("b", 0.0, 0.0),
    ]
    assert_same_rows(collect_sorted_rows(standardized_df, "g", "z_x", "z_y"), expected)
    correlations_df = statistics.compute_correlations(
        standardized_df.filter("g = 'a'"), ["x", "y"]
    )
    assert collect_sorted_rows(correlations_df) == [("x", "y", 3, None)]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        previous_row, row = row, [row[0] + 1]
        for column, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[column] + (left_char != right_char),
                    previous_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, max_distance):
    rng = random.Random(max_distance)

    def misspell(word):
        for _ in range(rng.randrange(max_distance + 2)):
            index = rng.randrange(len(word) + 1)
            word = (
                word[:index]
                + rng.choice(["", "a", "z"])
                + word[index + rng.randrange(2) :]
            )
        return word

    words = [
        (rng.randrange(2), "".join(rng.choices("abc😀", k=rng.randrange(24))))
        for _ in range(120)
    ]
    probes = [(year, misspell(word)) for year, word in 4 * words]
    result_df = find_similar_spellings(
        make_df(spark, {"year": "int", "probe": "string"}, [*probes, (0, None)]),
        make_df(spark, {"year": "int", "word": "string"}, words),
        ["year"],
        max_distance,
    )
    pairs = {
        (year, probe, word)
        for year, probe in probes
        for other_year, word in words
        if year == other_year
    }
    pair_distances = [
        (*pair, edit_distance(*pair[1:]))
        for pair in pairs
        if abs(len(pair[1]) - len(pair[2])) <= max_distance
    ]
    assert_same_rows(
        collect_sorted_rows(result_df),
        [row for row in pair_distances if row[-1] <= max_distance],
    )


def generate_point_clouds():
    rng = random.Random(5)
    return {
        "few": [(1, 0.0, 0.0), (2, 1.0, 1.0), (3, 1.0, 1.0)],
        "alone": [(1, 0.0, 0.0)],
        "lattice": [
            (key, float(rng.randrange(9)), float(rng.randrange(9)))
            for key in range(500)
        ],
        "hot spot": [
            (
                key,
                *(
                    (0.0, 0.0)
                    if key % 2
                    else (rng.lognormvariate(0, 2), rng.gauss(0, 1))
                ),
            )
            for key in range(4000)
        ],
    }


@pytest.mark.parametrize("cloud", generate_point_clouds())
def test_nearest_neighbours_are_exact(spark, cloud):
    points = generate_point_clouds()[cloud]
    df = make_df(spark, {"id": "bigint", "x": "double", "y": "double"}, points)
    result_df = find_nearest_neighbours(
        df, df, SearchSpace(["x", "y"], "id"), 4, box_rows=12
    )
    ids, xs, ys = map(np.array, zip(*points))
    expected = []
    for key, x, y in points:
        distances = np.sqrt((xs - x) ** 2 + (ys - y) ** 2)
        nearest = [
            index for index in np.lexsort((ids, distances))[:5] if ids[index] != key
        ][:4]
        expected += [
            (key, rank, int(ids[index]), distances[index])
            for rank, index in enumerate(nearest, 1)
        ]
    assert_same_rows(
        collect_sorted_rows(result_df, "id", "place", "match_id", "distance"), expected
    )


def test_neighbours_in_twelve_dimensions_are_exact_across_many_leaves(spark):
    rng = np.random.default_rng(4)
    feature_columns = [f"axis{index}" for index in range(12)]
    points = rng.normal(size=(1500, 3)) @ rng.normal(size=(3, 12)) + 0.3 * rng.normal(
        size=(1500, 12)
    )
    rows = [(key, *point) for key, point in enumerate(points)]
    df = make_df(
        spark, {"id": "bigint"} | dict.fromkeys(feature_columns, "double"), rows
    )
    result_df = find_nearest_neighbours(
        df.filter("id < 200"),
        df.filter("id >= 200"),
        SearchSpace(feature_columns, "id"),
        5,
        box_rows=16,
    )
    nearest = (
        200
        + np.linalg.norm(points[:200, None] - points[200:], axis=2).argsort(axis=1)[
            :, :5
        ]
    )
    expected = [
        (key, rank, int(match_id))
        for key in range(200)
        for rank, match_id in enumerate(nearest[key], 1)
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "id", "place", "match_id"), expected
    )


def test_leaf_size_scales_with_candidate_count_to_bound_visits(spark, monkeypatch):
    def search_spy(visits_df, *args, original_search=neighbours._search):
        visit_counts.append(visits_df.count())
        return original_search(visits_df, *args)

    points = np.random.default_rng(7).normal(size=(9000, 8))
    feature_columns = [f"axis{index}" for index in range(8)]
    visit_counts = []
    df = make_df(
        spark,
        {"id": "bigint"} | dict.fromkeys(feature_columns, "double"),
        zip(range(9000), *points.T),
    )
    monkeypatch.setattr(neighbours, "BOX_ROWS", 16)
    monkeypatch.setattr(neighbours, "_search", search_spy)
    result_df = find_nearest_neighbours(
        df.filter("id < 50"),
        df.filter("id >= 50"),
        SearchSpace(feature_columns, "id"),
        5,
    )
    nearest = (
        50
        + np.linalg.norm(points[:50, None] - points[50:], axis=2).argsort(axis=1)[:, :5]
    )
    expected = [
        (key, rank, int(match_id))
        for key in range(50)
        for rank, match_id in enumerate(nearest[key], 1)
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "id", "place", "match_id"), expected
    )
    assert 4 * 50 < sum(visit_counts) <= 64 * 50


def test_large_leaf_search_is_exact_with_ties_and_shared_entity_ids():
    points = np.random.default_rng(8).integers(12, size=(40_000, 4)) + 1e6
    entity_ids = np.arange(40_000) % 7
    result = find_nearest_pairs(
        points[:60], points, (entity_ids[:60], entity_ids), np.full(60, np.inf), 5
    )
    distances = np.where(
        entity_ids[:60, None] == entity_ids,
        np.inf,
        np.linalg.norm(points[:60, None] - points, axis=2),
    )
    assert np.array_equal(
        result.candidate, distances.argsort(axis=1, kind="stable")[:, :5].ravel()
    )
    assert result.n_compared < 60 * 1500


def test_adjusted_pace_matches_reference_solver(spark):
    rng = random.Random(6)
    matchups = [
        [0, rng.randrange(1, 7)] if index % 3 else rng.sample(range(7), 2)
        for index in range(90)
    ]
    games = [(str(index), "busy", matchup) for index, matchup in enumerate(matchups)]
    games += [("90", "quiet", [1, 2]), ("91", "quiet", [1, 2])]
    team_games = [
        (game, team, season, rng.uniform(80, 110))
        for game, season, teams in games
        for team in teams
    ]
    invalid_rows = [
        ("92", 1, 99.0),
        ("92", 2, 0.0),
        ("93", 1, 90.0),
        ("93", 2, 91.0),
        ("93", 3, 92.0),
        ("0", 0, math.nan),
    ]
    box_scores_df = make_df(
        spark,
        schemas.TEAM_BOX_SCORES,
        [(game, team, value) for game, team, _, value in team_games] + invalid_rows,
    )
    season_rows = [
        (game.zfill(10), season)
        for game, season, _ in [*games, ("92", "busy", []), ("93", "busy", [])]
    ]
    game_seasons_df = make_df(
        spark, {"game_id": "string", "season": "string"}, season_rows
    )
    adjusted_df = pace.compute_adjusted_pace(box_scores_df, game_seasons_df)
    assert_same_rows(collect_sorted_rows(adjusted_df), solve_pace(team_games))
