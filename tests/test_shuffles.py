"""Tests for shuffle volume and skew in jobs over all box scores, when no table is small enough to broadcast."""

import pytest

from rimcast import runtime, schemas
from rimcast.operators.games import clean_games
from rimcast.operators.history import build_team_stints
from rimcast.operators.trends import compute_rolling_form
from rimcast.settings import DEFAULTS
from rimcast.streaming.jobs import rate_averager
from tests.support import (
    configured,
    make_df,
    collect_sorted_rows,
    total_shuffle_bytes,
    total_shuffle_records,
    task_metrics,
)
from tests.test_skew import LARGE_SCALE_CONFIG, N_ROWS, assert_evenly_shuffled

N_PLAYERS = 2_003


@pytest.fixture(autouse=True)
def at_scale(spark):
    with configured(spark, LARGE_SCALE_CONFIG):
        yield


def box_scores(spark, **columns):
    """Generate box scores with 12 players per game and random rates. ``columns`` overrides per-column SQL expressions."""
    column_exprs = {
        "game_id": "id DIV 12",
        "team_id": "1",
        "player_id": f"id % {N_PLAYERS}",
        "note": "NULL",
    }
    column_exprs |= {
        name: f"rand({seed})" for seed, name in enumerate(schemas.PLAYER_RATES)
    }
    column_exprs |= {"loaded_at": "'2000-01-02'"} | columns
    cast_exprs = (
        f"CAST({column_exprs[name]} AS {sql_type}) AS {name}"
        for name, sql_type in schemas.PLAYER_BOX_SCORES.columns.items()
    )
    return runtime.materialize(
        spark.range(N_ROWS, numPartitions=16).selectExpr(*cast_exprs)
    )


def logs(spark):
    columns = (
        "lpad(id, 10, '0') AS game_id",
        "1L AS team_id",
        "'2000-01-01' AS game_date",
        "'1999-00' AS season",
    )
    return spark.range(N_ROWS // 12).selectExpr("id AS row_ord", *columns)


def stints(spark, boxes):
    return build_team_stints(
        boxes,
        logs(spark),
        make_df(spark, schemas.PLAYER_TOTALS, [(1, "1999-00", "Al", 1)]),
    )


def form(spark, boxes):
    return compute_rolling_form(boxes, clean_games(logs(spark), DEFAULTS.window))


def collect_task_metrics(spark, event_log, report, **columns):
    boxes = box_scores(spark, **columns)
    with task_metrics(spark, event_log) as metrics:
        assert report(spark, boxes).toArrow().num_rows >= N_PLAYERS
    return metrics


@pytest.mark.parametrize("report", [stints, form])
def test_report_shuffles_box_scores_once_by_game_and_once_by_player(
    spark, event_log, report
):
    assert (
        total_shuffle_records(collect_task_metrics(spark, event_log, report))
        < 2.4 * N_ROWS
    )


@pytest.mark.parametrize("report", [stints, form])
def test_report_does_not_shuffle_rate_columns_missing_from_output(
    spark, event_log, report
):
    baseline_metrics = collect_task_metrics(
        spark, event_log, report, pace="0", ts_pct="0", usg_pct="0"
    )
    assert total_shuffle_bytes(
        collect_task_metrics(spark, event_log, report)
    ) < 1.05 * total_shuffle_bytes(baseline_metrics)


@pytest.mark.parametrize(
    "player_id", ["id", "IF(id % 3 = 0, 0, id)"], ids=["many players", "many revisions"]
)
@pytest.mark.parametrize("report", [stints, form])
def test_report_distributes_hot_game_key_across_tasks(
    spark, event_log, report, player_id
):
    skewed_game_id_expr = "IF(id % 3 = 0, 0, id DIV 12)"
    assert_evenly_shuffled(
        collect_task_metrics(
            spark, event_log, report, game_id=skewed_game_id_expr, player_id=player_id
        )
    )


def test_stream_shuffles_new_box_scores_once_by_game_and_once_by_output_partition(
    spark, event_log, tmp_path
):
    initial_df = box_scores(spark)
    new_df = box_scores(spark, loaded_at="'2000-01-03'")
    job = rate_averager(initial_df, runtime.materialize(logs(spark)), str(tmp_path))
    job.store_batch(initial_df)
    with task_metrics(spark, event_log) as metrics:
        job.store_batch(new_df.union(initial_df.filter("player_id = 1")))
    # Redelivered rows also cause stored rows with the same load time to be shuffled.
    assert total_shuffle_records(metrics) < (2.4 + 1) * N_ROWS
    assert collect_sorted_rows(job.read().selectExpr("sum(box_rows)")) == [
        (2 * N_ROWS,)
    ]


def test_forced_skew_join_optimization_restores_session_config_on_error(spark):
    with pytest.raises(InterruptedError), runtime.force_skew_join_optimization(spark):
        raise InterruptedError
    assert {
        name: spark.conf.get(name) for name in LARGE_SCALE_CONFIG
    } == LARGE_SCALE_CONFIG
