"""Data skew tests: large shuffles must stay balanced across tasks when one key holds a third of the rows."""

import pytest

from rimcast import runtime, schemas
from rimcast.operators import box_scores, rates
from rimcast.operators.relational import flag_matches
from rimcast.operators.running import with_running_means
from rimcast.plans import ratings, reports
from rimcast.streaming.jobs import rate_averager
from tests.support import task_metrics

N_ROWS = 120_000
MAX_TASK_SHARE = 0.2

# Simulate cluster scale, where no table is small enough to broadcast and a hot partition exceeds the skew threshold.
LARGE_SCALE_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

WORKLOADS = {
    "season averages": lambda boxes_df, games_df, _: rates.player_rates(
        boxes_df, games_df
    ).toArrow(),
    "latest revisions": lambda boxes_df, _games_df, _: box_scores.get_latest_revisions(
        boxes_df
    ).toArrow(),
    "flags": lambda boxes_df, games_df, _: flag_matches(
        boxes_df, games_df, ["game_id"], "logged"
    ).toArrow(),
    "running means": lambda boxes_df, _games_df, _: with_running_means(
        boxes_df, ["player_id"], ["poss"], "pie", 5, 2000
    ).toArrow(),
    "stream batch": lambda boxes_df, games_df, output_dir: rate_averager(
        boxes_df, games_df, output_dir
    ).store_batch(boxes_df),
}


@pytest.fixture
def at_scale(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_KEYS", 0)
    original_config = {name: spark.conf.get(name) for name in LARGE_SCALE_CONFIG}
    for name, value in LARGE_SCALE_CONFIG.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_config.items():
        spark.conf.set(name, value)


def skewed_tables(spark):
    """Return one season of box scores and games, where one game and one player each hold a third of the box scores."""
    boxes_df = spark.range(N_ROWS, numPartitions=16).selectExpr(
        "lpad(IF(id % 3 = 0, 0, id DIV 12), 10, '0') AS game_id",
        "1L AS team_id",
        "IF(id % 3 = 1, 0, id) AS player_id",
        *(f"rand({seed}) AS {name}" for seed, name in enumerate(schemas.PLAYER_RATES)),
        "string(NULL) AS note",
        "timestamp_ntz'2000-01-01' AS loaded_at",
    )
    games_df = spark.range(N_ROWS // 12).selectExpr(
        "lpad(id, 10, '0') AS game_id", "1L AS team_id", "'1999-00' AS season"
    )
    return runtime.materialize(boxes_df), runtime.materialize(games_df)


@pytest.fixture(scope="module")
def hot_team_dir(spark, tmp_path_factory):
    """Write one season of rating inputs in which one team has a third of the players, and return the directory."""
    data_dir = tmp_path_factory.mktemp("hot_team")
    n_teams = N_ROWS // 12
    column_exprs = {
        "row_ord": "team",
        "game_id": "team",
        "team_id": "team",
        "player_id": "id",
        "season": "'1999-00'",
        "game_date": "'2000-01-01'",
        "loaded_at": "'2000-01-01'",
    }
    for table in schemas.RATING_INPUTS:
        n_rows, team_expr = (
            (N_ROWS, "IF(id % 3 = 0, 0, id DIV 12)")
            if "player_id" in table.columns
            else (n_teams, "id")
        )
        cast_exprs = (
            f"CAST({column_exprs.get(name, f'1 + 99 * rand({seed})')} AS {sql_type}) AS {name}"
            for seed, (name, sql_type) in enumerate(table.columns.items())
        )
        df = (
            spark.range(n_rows, numPartitions=16)
            .selectExpr("id", f"{team_expr} AS team")
            .selectExpr(*cast_exprs)
        )
        df.write.parquet(f"{data_dir}/{table.name}.parquet")
    return str(data_dir)


def assert_evenly_shuffled(metrics):
    reads_by_stage = [
        [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks]
        for tasks in metrics.values()
    ]
    max_shares = [
        max(task_reads) / sum(task_reads)
        for task_reads in reads_by_stage
        if sum(task_reads) >= N_ROWS / 4
    ]
    assert max_shares and max(max_shares) <= MAX_TASK_SHARE


@pytest.mark.parametrize("work", WORKLOADS)
def test_hot_key_is_distributed_across_tasks(
    spark, at_scale, event_log, tmp_path, work
):
    with task_metrics(spark, event_log) as metrics:
        WORKLOADS[work](*skewed_tables(spark), str(tmp_path))
    assert_evenly_shuffled(metrics)


@pytest.mark.parametrize(
    "job",
    [reports.team_win_shares, ratings.player_ratings],
    ids=lambda job: job.__name__,
)
def test_hot_team_key_is_distributed_across_tasks_end_to_end(
    spark, at_scale, event_log, hot_team_dir, job
):
    with task_metrics(spark, event_log) as metrics:
        job(spark, hot_team_dir).toArrow()
    assert_evenly_shuffled(metrics)
