"""Test the train/test split and cross-validation folds for the random forest selection model."""

import math
from dataclasses import replace

import pytest
from rimcast.models.inputs import with_fold, with_split
from rimcast.plans import features, features_sql
from rimcast.plans.league import League
from rimcast.settings import ModelSettings
from tests.support import collect_sorted_rows, run_sql

TARGET_SEASON = "2022-23"

# A small forest is enough for tests that check pipeline logic rather than model quality.
SMALL_FOREST_SETTINGS = ModelSettings(trees=10, max_depth=8)


@pytest.fixture(scope="module")
def labels(data_dir):
    return run_sql(data_dir, features_sql.TRAINING_TABLE).to_pandas()


@pytest.fixture(scope="module")
def training(spark, data_dir):
    return League(spark, data_dir).model_rows


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


def test_split_is_complete_proportional_and_independent_of_partitioning(
    spark, data_dir, labels, training
):
    result_df = features.train_test_split(spark, data_dir)
    split_pdf = result_df.toPandas()
    assert len(split_pdf.merge(labels)) == len(split_pdf) == len(labels)
    assert (
        (split_pdf.split_name == "holdout") == (split_pdf.season == TARGET_SEASON)
    ).all()
    past_pdf = split_pdf[split_pdf.season != TARGET_SEASON]
    for subset_pdf in [
        past_pdf,
        *(season_pdf for _, season_pdf in past_pdf.groupby("season")),
    ]:
        assert (subset_pdf.split_name == "train").mean() == pytest.approx(
            0.8, abs=2 / math.sqrt(len(subset_pdf))
        )
    assert collect_sorted_rows(
        with_split(training.repartition(7), ModelSettings()), *result_df.columns
    ) == collect_sorted_rows(result_df)


def test_folds_are_grouped_by_player(training):
    folds_pdf = with_fold(training, 3, 42).toPandas()
    assert folds_pdf.groupby("player_id").fold.nunique().max() == 1
    assert list(folds_pdf.fold.value_counts(normalize=True)) == pytest.approx(
        [1 / 3] * 3, abs=0.06
    )
