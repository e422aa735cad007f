"""Test PCA, archetype clustering and nearest neighbours against NumPy on the same z-scores."""

import numpy as np
import pytest

from rimcast.models.archetypes import cluster_archetypes
from rimcast.operators.neighbours import SearchSpace, find_nearest_neighbours
from rimcast.operators.statistics import z_score_names
from rimcast.plans import exploration, features_sql
from rimcast.settings import FEATURES
from tests.support import (
    assert_same_rows,
    read_csv_lines,
    make_df,
    collect_sorted_rows,
    run_sql,
)

Z_SCORE_COLUMNS = z_score_names(FEATURES)
TARGET_SEASON = "2022-23"


@pytest.fixture(scope="module")
def points(data_dir):
    query = f"""
    SELECT z.*, player_name, selected
    FROM ({features_sql.STANDARDIZED_FEATURES}) z JOIN ({features_sql.TRAINING_TABLE}) USING (player_id, season)
    ORDER BY player_id, season"""
    return run_sql(data_dir, query).to_pandas()


@pytest.fixture(scope="module")
def plane(points):
    season_pdf = points[points.season == TARGET_SEASON]
    scores = season_pdf[Z_SCORE_COLUMNS].to_numpy() @ reference_pca(season_pdf)[1].T
    return season_pdf[["player_id", "player_name", "selected"]].assign(
        pc1=scores[:, 0], pc2=scores[:, 1]
    )


def reference_pca(season_pdf):
    """Return all explained variances and the first two sign-normalized components, computed by SVD."""
    _, singular_values, components = np.linalg.svd(
        season_pdf[Z_SCORE_COLUMNS].to_numpy(), full_matrices=False
    )
    normalized = [
        component * np.sign(component[np.abs(component).argmax()])
        for component in components[:2]
    ]
    return singular_values**2 / len(season_pdf), np.array(normalized)


def to_tuples(pdf):
    return list(pdf.itertuples(index=False, name=None))


def test_pca_projection(spark, data_dir, plane, tmp_path):
    assert_same_rows(
        collect_sorted_rows(exploration.pca_projection(spark, data_dir, str(tmp_path))),
        to_tuples(plane),
    )
    header, lines = read_csv_lines(tmp_path / "principal_components.csv")
    assert (header, len(lines)) == (
        "SEASON,COMPONENT,FEATURE,LOADING,PLACE,VARIANCE_SHARE",
        24,
    )


def test_pca_explained_variance(spark, data_dir, points, plane):
    variances, _ = reference_pca(points[points.season == TARGET_SEASON])
    expected = [
        (index + 1, len(plane), variances[index], variances[index] / variances.sum())
        for index in range(2)
    ]
    assert_same_rows(
        collect_sorted_rows(exploration.pca_variance(spark, data_dir)), expected
    )


def test_pca_loadings(spark, data_dir, points):
    expected = [
        (component, FEATURES[index], loadings[index], rank)
        for component, loadings in enumerate(
            reference_pca(points[points.season == TARGET_SEASON])[1], 1
        )
        for rank, index in enumerate(np.argsort(-np.abs(loadings)), 1)
    ]
    assert_same_rows(
        collect_sorted_rows(exploration.pca_loadings(spark, data_dir)), expected
    )


def test_pca_by_season(spark, data_dir, points):
    expected = []
    for season, season_pdf in points.groupby("season"):
        variances, components = reference_pca(season_pdf)
        for index, loadings in enumerate(components if len(season_pdf) >= 3 else []):
            share = variances[index] / variances.sum()
            expected += [
                (season, index + 1, feature, loading, share)
                for feature, loading in zip(FEATURES, loadings)
            ]
    assert_same_rows(
        collect_sorted_rows(exploration.pca_by_season(spark, data_dir)), expected
    )


def test_pca_cohorts(spark, data_dir, plane):
    picks_pdf = run_sql(
        data_dir, "SELECT DISTINCT cohort, player_id FROM cohort_picks"
    ).to_pandas()
    by_label = [
        ("label", "selected" if row[2] else "not_selected", *row)
        for row in to_tuples(plane)
    ]
    by_list = [("list", *row) for row in to_tuples(picks_pdf.merge(plane))]
    assert by_list
    assert_same_rows(
        collect_sorted_rows(exploration.pca_cohorts(spark, data_dir)),
        by_label + by_list,
    )


def test_pca_contested_selections(spark, data_dir, plane):
    expected = []
    for player_id, name, selected, x, y in to_tuples(plane):
        others = plane[plane.player_id != player_id]
        knn_labels = others.selected.to_numpy()[
            np.argsort(np.hypot(others.pc1 - x, others.pc2 - y), kind="stable")[:10]
        ]
        if 2 * np.sum(knn_labels != selected) > len(knn_labels):
            expected.append(
                (
                    player_id,
                    name,
                    "disputed" if selected else "snub",
                    int(knn_labels.sum()),
                    x,
                    y,
                )
            )
    assert expected
    assert_same_rows(
        collect_sorted_rows(exploration.pca_contested_selections(spark, data_dir)),
        expected,
    )


def test_archetypes_are_converged_ordered_and_deterministic(spark, data_dir, points):
    result_df = exploration.player_archetypes(spark, data_dir)
    clustered_pdf = points.merge(result_df.toPandas(), validate="one_to_one")
    centroids = clustered_pdf.groupby("archetype")[Z_SCORE_COLUMNS].mean()
    distances = np.linalg.norm(
        clustered_pdf[Z_SCORE_COLUMNS].to_numpy()[:, None] - centroids.to_numpy(),
        axis=2,
    )
    assigned_distances = distances[
        np.arange(len(clustered_pdf)), clustered_pdf.archetype - 1
    ]
    assert len(clustered_pdf) == len(points) and list(centroids.index) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert centroids.z_pts.is_monotonic_decreasing
    assert np.allclose(clustered_pdf.distance, assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    assert np.sum(assigned_distances**2) <= 0.5 * np.sum(
        clustered_pdf[Z_SCORE_COLUMNS].to_numpy() ** 2
    )
    assert_same_rows(
        collect_sorted_rows(exploration.player_archetypes(spark, data_dir)),
        collect_sorted_rows(result_df),
    )


@pytest.mark.parametrize("places", [1, 3, 5, 6])
def test_no_empty_clusters_with_mostly_duplicate_points(spark, places):
    rows = [
        (player_id, "s", 1000.0 ** -min(player_id, places - 1), 0.1)
        for player_id in range(300)
    ]
    df = make_df(
        spark,
        {"player_id": "bigint", "season": "string", "x": "double", "y": "double"},
        rows,
    )
    assignments = dict(
        collect_sorted_rows(
            cluster_archetypes(df, ["x", "y"], 5, seed=1), "player_id", "archetype"
        )
    )
    assert set(assignments.values()) == set(range(1, min(places, 5) + 1))
    assert [assignments[player_id] for player_id in range(300)] == sorted(
        assignments.values()
    )


def test_similar_players_are_exact_nearest_neighbours(spark, data_dir, points):
    result_pdf = (
        exploration.similar_players(spark, data_dir).toPandas().sort_values("place")
    )
    current = points[points.season == TARGET_SEASON].set_index("player_id")
    past = points[points.season != TARGET_SEASON]
    assert result_pdf.groupby("player_id").size().to_dict() == dict.fromkeys(
        current.index, 5
    )
    past = past.set_index(["player_id", "season"])
    correct_count = 0
    vectors = past[Z_SCORE_COLUMNS].to_numpy()
    candidate_ids = past.index.get_level_values("player_id")
    for player_id, matches in result_pdf.groupby("player_id"):
        distances = np.linalg.norm(
            vectors - current.loc[player_id, Z_SCORE_COLUMNS].to_numpy(float), axis=1
        )
        match_indices = past.index.get_indexer(
            list(zip(matches.match_player_id, matches.match_season))
        )
        assert (
            player_id not in candidate_ids[match_indices]
            and len(set(match_indices)) == 5
        )
        assert (
            np.allclose(matches.distance, distances[match_indices])
            and matches.distance.is_monotonic_increasing
        )
        assert list(matches.match_selected) == list(past.selected.iloc[match_indices])
        correct_count += np.sum(
            distances[match_indices]
            <= np.sort(distances[candidate_ids != player_id])[4]
        )
    assert correct_count == len(result_pdf)


def test_similarity_search_compares_under_ten_percent_of_pairs(spark, samples_dir):
    z_scores = run_sql(f"{samples_dir}/sf0.1", features_sql.STANDARDIZED_FEATURES)
    df = spark.createDataFrame(z_scores)
    comparison_count = spark.sparkContext.accumulator(0)
    current_df = df.where(df.season == TARGET_SEASON)
    past_df = df.where(df.season != TARGET_SEASON)
    result_df = find_nearest_neighbours(
        current_df,
        past_df,
        SearchSpace(Z_SCORE_COLUMNS, "player_id"),
        5,
        compared=comparison_count,
    )
    assert result_df.count() == 5 * current_df.count()
    assert 0 < comparison_count.value < 0.1 * current_df.count() * past_df.count()
