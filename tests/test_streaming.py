"""Test streaming jobs with late, duplicate and out-of-order data, restarts and redelivered batches."""

import os
import random
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rimcast import schemas
from rimcast.operators.relational import union_by_name
from rimcast.plans import games_sql, maintenance_sql, streams, streams_sql
from rimcast.plans.league import League
from rimcast.runtime import materialize
from rimcast.settings import DEFAULTS, Settings, StreamSettings
from rimcast.sources.folders import FolderInUse
from rimcast.sources.loaders import BoxScoreStore, Quarantine, TotalsStore
from rimcast.sources.stored import PartitionedTable
from rimcast.streaming import jobs
from tests import awkward
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    total_bytes_written,
    list_data_files,
    make_df,
    total_records_read,
    collect_sorted_rows,
    run_sql,
    task_metrics,
    write_tables,
)

RATE_TABLES = ("counted_rows.parquet", "player_season_sums.parquet")


def write_landing_file(folder, table, rows):
    """Write a Parquet file with an old modification time to simulate a copy from an archive."""
    folder.mkdir(exist_ok=True)
    path = folder / f"{len(list(folder.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(table.columns, rows), path)
    os.utime(path, (1e9, 1e9))


def load_box_scores(stream, league, folder):
    return jobs.box_score_loader(
        stream, league.games, BoxScoreStore.in_folder(league.spark, folder)
    )


def merge_team_totals(stream, league, folder):
    store = TotalsStore.in_folder(league.spark, folder, schemas.TEAM_TOTALS)
    store.start_from(league[schemas.TEAM_TOTALS])
    return jobs.totals_merger(
        stream, DEFAULTS.seasons, store, Quarantine.for_seasons(league.spark, folder)
    )


# Stream name -> (source table, job factory, SQL query for the expected output).
STREAMS = {
    "box_score_loader": (
        schemas.BOX_PAYLOADS,
        load_box_scores,
        maintenance_sql.FIRST_FETCHED_BOX_SCORES,
    ),
    "totals_merger": (
        schemas.SEASON_PAYLOADS,
        merge_team_totals,
        streams_sql.MERGED_TEAM_TOTALS,
    ),
    "game_cleaner": (
        schemas.GAME_LOGS,
        lambda stream, league, output_dir: jobs.game_cleaner(
            stream, DEFAULTS.window, output_dir
        ),
        games_sql.CLEAN_GAME_LOGS,
    ),
    "rate_averager": (
        schemas.PLAYER_BOX_SCORES,
        lambda stream, league, output_dir: jobs.rate_averager(
            stream, league.games, output_dir
        ),
        streams_sql.DEDUPLICATED_PLAYER_RATES,
    ),
    "fetch_monitor": (
        schemas.BOX_PAYLOADS,
        lambda stream, league, output_dir: jobs.fetch_monitor(stream, output_dir),
        streams_sql.HOURLY_FETCH_HEALTH,
    ),
    "selection_counter": (
        schemas.ROSTER_PAGES,
        lambda stream, league, output_dir: jobs.selection_counter(
            stream, league[schemas.NAME_ALIASES], DEFAULTS.labels, output_dir
        ),
        streams_sql.ROSTER_PAGE_APPEARANCES,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_restart_after_crash_before_checkpoint_is_idempotent(
    spark, awkward_dir, tmp_path, name
):
    table, make_job, query = STREAMS[name]
    rows = awkward.tables()[table.name]
    if name != "box_score_loader":
        random.Random(1).shuffle(rows)
    landing_dir = tmp_path / "landing"
    checkpoint_dir = str(tmp_path / "progress")
    write_landing_file(landing_dir, table, rows[: len(rows) // 2])
    job = make_job(
        jobs.read_landing_stream(spark, str(landing_dir), table),
        League(spark, awkward_dir),
        str(tmp_path / "out"),
    )
    job.start(checkpoint_dir).awaitTermination()

    def store_and_crash(batch_df):
        job.store_batch(batch_df)
        raise ConnectionError("lost before the progress was saved")

    write_landing_file(landing_dir, table, rows[len(rows) // 2 :])
    with pytest.raises(StreamingQueryException, match="lost before"):
        replace(job, store_batch=store_and_crash).start(
            checkpoint_dir
        ).awaitTermination()
    job.start(checkpoint_dir).awaitTermination()
    expected = run_sql(awkward_dir, query)
    assert_same_rows(
        collect_sorted_rows(job.read(), *expected.column_names),
        collect_sorted_rows(expected),
    )


def test_late_log_rows_insert_update_and_delete_games_after_replay(spark, tmp_path):
    historical_rows = [
        (10, "1", 1, "2000-01-05", "1999-00"),
        (11, "2", 1, "2001-01-05", "2000-01"),
        (12, "3", 1, None, "1999-00"),
    ]
    late_rows = [
        (1, "01", 2, "2000-04-05", "1999-00"),
        (2, "2", 2, "2002-01-05", "2001-02"),
        (3, "3", 2, "2002-01-06", "2001-02"),
    ]
    data_dir = write_tables(tmp_path / "in", {"game_logs": historical_rows})
    output_dir = tmp_path / "out"
    assert collect_sorted_rows(
        streams.stream_clean_game_logs(spark, data_dir, str(output_dir)), "row_ord"
    ) == [(10,), (11,)]
    write_landing_file(
        output_dir / "game_cleaning" / "landing",
        schemas.GAME_LOGS,
        [*late_rows, (99, "2", 3, "2003-01-05", "2002-03")],
    )
    assert collect_sorted_rows(
        streams.stream_clean_game_logs(spark, data_dir, str(output_dir))
    ) == [
        ("0000000002", 2, date(2002, 1, 5), "2001-02", 2),
        ("0000000003", 2, date(2002, 1, 6), "2001-02", 3),
    ]


def test_responses_are_loaded_in_order_in_bounded_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def record_and_load(store, games_df, batch_df):
        batches.append(
            sorted(
                payload_id
                for (payload_id,) in collect_sorted_rows(batch_df, "payload_id")
            )
        )
        original_load(store, games_df, batch_df)

    batches, original_load = [], BoxScoreStore.load
    monkeypatch.setattr(BoxScoreStore, "load", record_and_load)
    small_batch_settings = Settings(
        streams=StreamSettings(files_per_batch=2, rows_per_file=25)
    )
    loaded_df = streams.checkpointed_box_load(
        spark, awkward_dir, str(tmp_path), small_batch_settings
    )
    assert_matches_sql(loaded_df, awkward_dir, maintenance_sql.FIRST_FETCHED_BOX_SCORES)
    assert len(batches) > 3 and max(map(len, batches)) <= 50
    assert sum(batches, []) == list(range(len(awkward.tables()["box_payloads"])))


def test_small_game_log_batch_touches_only_its_bucket(spark, event_log, tmp_path):
    logs_df = make_df(
        spark,
        schemas.GAME_LOGS,
        [
            (game_id, str(game_id), 1, "2000-01-05", "1999-00")
            for game_id in range(6400)
        ],
    )
    job = jobs.game_cleaner(logs_df, DEFAULTS.window, str(tmp_path), buckets=32)
    job.store_batch(job.changes.filter("row_ord > 0"))
    files_before = list_data_files(tmp_path)
    with task_metrics(spark, event_log) as metrics:
        job.store_batch(job.changes.filter("row_ord = 0"))
    assert total_records_read(metrics) < 6400 / 4 and job.read().count() == 6400
    assert len({path.parent for path in files_before ^ list_data_files(tmp_path)}) == 1


def test_small_or_redelivered_box_score_batch_touches_only_its_bucket(
    spark, event_log, tmp_path
):
    box_scores_df = make_df(
        spark,
        schemas.PLAYER_BOX_SCORES,
        [("1", 1, player_id) for player_id in range(6400)],
    )
    games_df = make_df(
        spark,
        schemas.CLEANED_GAME_LOGS,
        [dict(game_id="0000000001", team_id=1, season="1999-00")],
    )
    job = jobs.rate_averager(box_scores_df, games_df, str(tmp_path), buckets=32)
    job.store_batch(box_scores_df)
    files_before = list_data_files(tmp_path)
    with task_metrics(spark, event_log) as metrics:
        job.store_batch(box_scores_df.filter("player_id = 7"))
    assert total_records_read(metrics) < 6400 / 4 and set(
        collect_sorted_rows(job.read(), "box_rows")
    ) == {(1,)}
    assert list_data_files(tmp_path) == files_before
    job.store_batch(box_scores_df.filter("player_id = 7").withColumn("pie", F.lit(0.5)))
    assert Counter(
        path.parts[0] for path in files_before ^ list_data_files(tmp_path)
    ) == dict.fromkeys(RATE_TABLES, 1)


def test_box_scores_are_deduplicated_regardless_of_batch_load_time_range(
    spark, tmp_path
):
    def make_box_row(hour, player_id=1, game_id="1", pie=0.5):
        loaded_at = hour and datetime(2000, 1, 1, hour, microsecond=1)
        return dict(
            game_id=game_id,
            team_id=1,
            player_id=player_id,
            pie=pie,
            loaded_at=loaded_at,
        )

    batches = [
        [make_box_row(None), make_box_row(None, player_id=None, pie=None)],
        [
            make_box_row(3),
            make_box_row(5),
            make_box_row(5),
            make_box_row(None),
            make_box_row(3, game_id=None),
        ],
        [],
        [
            *map(make_box_row, (2, 3, 4, 6)),
            make_box_row(5, game_id="01"),
            make_box_row(5, pie=4.0),
            make_box_row(None, player_id=None, pie=float("nan")),
        ],
        [make_box_row(None), make_box_row(None, pie=1.0)],
    ]
    games_df = make_df(
        spark,
        schemas.CLEANED_GAME_LOGS,
        [dict(game_id="0000000001", team_id=1, season="1999-00")],
    )
    job = jobs.rate_averager(
        make_df(spark, schemas.PLAYER_BOX_SCORES, []), games_df, str(tmp_path)
    )
    for batch in batches:
        job.store_batch(make_df(spark, schemas.PLAYER_BOX_SCORES, batch))
    assert collect_sorted_rows(job.read(), "player_id", "box_rows", "pie") == [
        (1, 8, 1.0),
        (None, 1, None),
    ]


def build_keyed_job(spark, name, keys, folder):
    """Build the named job with one input row per key in the given range."""
    keys = spark.range(keys.start, keys.stop, keys.step).withColumn(
        "code", F.hex(F.xxhash64("id"))
    )
    if name == "game_cleaner":
        columns = (
            "id AS row_ord",
            "code AS game_id",
            "1 AS team_id",
            "'2000-01-05' AS game_date",
            "'1999-00' AS season",
        )
        return jobs.game_cleaner(keys.selectExpr(*columns), DEFAULTS.window, folder)
    if name == "rate_averager":
        box_scores_df = materialize(
            keys.selectExpr(
                "'1' AS game_id", "1L AS team_id", "id AS player_id", "sin(id) AS pie"
            )
        )
        games_df = make_df(
            spark,
            schemas.CLEANED_GAME_LOGS,
            [dict(game_id="0000000001", team_id=1, season="1999-00")],
        )
        return jobs.rate_averager(
            union_by_name(
                [make_df(spark, schemas.PLAYER_BOX_SCORES, []), box_scores_df]
            ),
            games_df,
            folder,
        )
    html_expr = "'<table><table><tr><td>' || code || '<table>' AS html"
    pages_df = keys.selectExpr("id AS page_id", "2000 AS season_year", html_expr)
    return jobs.selection_counter(
        pages_df, make_df(spark, schemas.NAME_ALIASES, []), DEFAULTS.labels, folder
    )


@pytest.mark.parametrize("name", ["game_cleaner", "rate_averager", "selection_counter"])
def test_bytes_written_per_batch_do_not_grow_with_table_size(
    spark, event_log, tmp_path, name
):
    bytes_written = []
    for table_size in (10_000, 100_000):
        job = build_keyed_job(
            spark, name, range(table_size), str(tmp_path / str(table_size))
        )
        job.store_batch(job.changes)
        with task_metrics(spark, event_log) as metrics:
            job.store_batch(
                build_keyed_job(spark, name, range(-500, 500), str(tmp_path)).changes
            )
        bytes_written.append(total_bytes_written(metrics))
        assert job.read().count() == table_size + 500
    assert 0 < bytes_written[1] <= 1.1 * bytes_written[0]


def test_averages_include_rows_exactly_once_after_interrupted_write(
    spark, tmp_path, monkeypatch
):
    def fail_on_sums_append(
        table, rows, mark=None, original_append=PartitionedTable.append
    ):
        if mark:
            raise InterruptedError
        original_append(table, rows)

    job = build_keyed_job(spark, "rate_averager", range(3), str(tmp_path))
    for revision in range(5):
        batch_df = job.changes.withColumn("pie", F.lit(float(revision)))
        if revision == 2:
            with monkeypatch.context() as patched, pytest.raises(InterruptedError):
                patched.setattr(PartitionedTable, "append", fail_on_sums_append)
                job.store_batch(batch_df)
        job.store_batch(batch_df)
    assert (
        collect_sorted_rows(job.read(), "box_rows", "pie", "ts_pct")
        == [(5, 2.0, None)] * 3
    )
    assert {
        path.parts[0].rpartition(".")[0]
        for path in list_data_files(tmp_path / "_replaced")
    } == set(RATE_TABLES)


def test_changing_bucket_count_raises_folder_conflict(spark, empty_dir, tmp_path):
    streams.stream_selection_counts(spark, empty_dir, str(tmp_path))
    with pytest.raises(FolderInUse):
        streams.stream_selection_counts(
            spark, empty_dir, str(tmp_path), Settings(streams=StreamSettings(buckets=9))
        )


def test_running_job_updates_table_as_files_arrive(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    failed_payload = (1, "7", awkward.FETCH_START_TIME, "<html>")
    write_landing_file(landing_dir, schemas.BOX_PAYLOADS, [failed_payload])
    job = jobs.fetch_monitor(
        jobs.read_landing_stream(spark, str(landing_dir), schemas.BOX_PAYLOADS),
        str(tmp_path / "out"),
    )
    query = job.start(str(tmp_path / "progress"), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.read()) == [
            (date(2023, 7, 10), 22, 1, 1, 1.0, 6)
        ]
        write_landing_file(tmp_path / "next", schemas.BOX_PAYLOADS, [failed_payload])
        (tmp_path / "next").rename(landing_dir / "next")
        query.processAllAvailable()
        assert collect_sorted_rows(job.read()) == [
            (date(2023, 7, 10), 22, 2, 2, 1.0, 12)
        ]
    finally:
        query.stop()
