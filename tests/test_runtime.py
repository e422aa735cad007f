"""Tests for checkpointing, size-checked broadcasts and concurrent actions."""

from types import SimpleNamespace

import pytest

from rimcast import runtime
from tests.support import collect_sorted_rows


def fake_session(master, checkpoint_dir):
    """Return a stub of a cluster SparkSession, since tests cannot start a real cluster."""
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_never_falls_back_to_local_dir():
    assert (
        runtime.get_shared_dir(fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(fake_session("yarn", None))


def test_default_output_dirs_are_unique_and_under_shared_dir(spark):
    first_dir = runtime.resolve_output_dir(spark)
    second_dir = runtime.resolve_output_dir(spark)
    assert (
        first_dir != second_dir and spark.conf.get("spark.checkpoint.dir") in first_dir
    )


@pytest.mark.parametrize(("size", "broadcast"), [(10, True), (11, False)])
def test_only_summaries_within_row_limit_are_broadcast(spark, capsys, size, broadcast):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined_df = spark.range(100).join(
            runtime.broadcast_summary(spark.range(size), max_rows=10), "id"
        )
        joined_df.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
    assert len(collect_sorted_rows(joined_df)) == size


def test_concurrent_actions_preserve_result_order_and_propagate_job_group_and_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        actions = [
            spark.range(3).count,
            lambda: sc.getLocalProperty("spark.jobGroup.id"),
        ]
        assert runtime.run_concurrently(actions) == [3, "nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently([lambda: 1, lambda: 1 / 0])


def test_size_estimates_stay_bounded_in_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(10):
        df = runtime.materialize(df.join(df.distinct(), "id"))
    assert (
        len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) < 100
    )
    assert sorted(row.id for row in df.collect()) == [0, 1, 2]
