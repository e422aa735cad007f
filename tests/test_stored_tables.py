"""Tests for stored tables and their loaders: deduplication, failure recovery and idempotent reruns."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rimcast import runtime, schemas
from rimcast.operators import rates
from rimcast.plans import (
    exchange,
    exchange_sql,
    ingest,
    ingest_sql,
    maintenance,
    maintenance_sql,
)
from rimcast.settings import SeasonRange
from rimcast.sources import folders
from rimcast.sources.folders import FolderInUse
from rimcast.sources.layered import LayeredTable, select_layers_to_compact
from rimcast.sources.loaders import (
    BoxScoreStore,
    GameLogStore,
    Quarantine,
    load_seasons,
)
from rimcast.sources.manifest import Layer, generate_commit_name
from rimcast.sources.stored import PartitionedTable, StoredTable
from rimcast.sources.tables import read_parquet
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    configured,
    list_data_files,
    make_df,
    total_records_read,
    make_response_body,
    collect_sorted_rows,
    run_sql,
    total_shuffle_bytes,
    task_metrics,
    write_tables,
)

COLUMNS = {"id": "int", "season": "string", "value": "string"}


def make_box_payload(payload_id, game_id, player_ids, hour=0):
    result_sets = (
        ["TEAM_ID", "PLAYER_ID"],
        [[1, player_id] for player_id in player_ids],
    ), (["TEAM_ID"], [[1]])
    return (
        payload_id,
        str(game_id),
        datetime(2023, 7, 10, hour),
        make_response_body(*result_sets),
    )


def merge_game_logs(store, output_dir, first_payload_id, rows_by_season):
    """Build one payload per season from (game ID, team ID) rows and merge them into the stored game log."""
    payloads = [
        (
            first_payload_id + i,
            "game_logs",
            season,
            None,
            awkward.FETCH_START_TIME,
            make_response_body((["GAME_ID", "TEAM_ID"], rows)),
        )
        for i, (season, rows) in enumerate(rows_by_season.items())
    ]
    payloads_df = make_df(store.table.spark, schemas.SEASON_PAYLOADS, payloads)
    load_seasons(
        payloads_df,
        SeasonRange(),
        [store],
        Quarantine.for_seasons(store.table.spark, str(output_dir)),
    )


def stop(*_):
    raise InterruptedError


@pytest.fixture
def table(spark, tmp_path):
    stored_table = PartitionedTable(spark, str(tmp_path / "my table"), COLUMNS)
    rows = [
        (1, "007", "a"),
        (2, "007", "b"),
        (3, "", "c"),
        (4, None, "d"),
        (5, "x/y %", "e"),
    ]
    stored_table.start_from(make_df(spark, COLUMNS, rows))
    return stored_table


@pytest.fixture
def load(spark, tmp_path):
    """Provide a function that loads payloads for the listed games 1 to 3 and returns the stored rows."""
    store = BoxScoreStore.in_folder(spark, str(tmp_path))
    games_df = make_df(
        spark,
        {"game_id": "string", "season": "string"},
        [(f"{game_id:010d}", str(game_id)) for game_id in (1, 2, 3)],
    )

    def load_payloads(*payloads, reload=False):
        store.load(games_df, make_df(spark, schemas.BOX_PAYLOADS, payloads), reload)
        return collect_sorted_rows(
            store.read().selectExpr(
                "target", "int(game_id) AS game", "player_id", "payload_id"
            )
        )

    load_payloads.store = store
    return load_payloads


def test_missing_table_is_empty_and_existing_table_is_not_reinitialized(
    spark, table, tmp_path
):
    assert (
        PartitionedTable(spark, str(tmp_path / "absent"), COLUMNS).read().collect()
        == []
    )
    table.start_from(make_df(spark, COLUMNS, [(9, "new", "z")]))
    assert collect_sorted_rows(table.read(), "id", "season") == [
        (1, "007"),
        (2, "007"),
        (3, ""),
        (4, None),
        (5, "x/y %"),
    ]


def test_schema_or_partitioning_mismatch_rejects_reads_and_writes(spark, table):
    files_before = list_data_files(table.path)
    df = make_df(spark, COLUMNS, [(9, "new", "z")])
    for mismatched_table in (
        StoredTable(spark, table.path, COLUMNS),
        replace(table, columns=COLUMNS | {"more": "int"}),
    ):
        with pytest.raises(FolderInUse):
            mismatched_table.read()
        for write in (
            mismatched_table.start_from,
            mismatched_table.append,
            mismatched_table.overwrite,
        ):
            with pytest.raises(FolderInUse):
                write(df)
    assert list_data_files(table.path) == files_before


def test_overwrite_preserves_table_on_failure_and_archives_it_on_success(
    spark, table, tmp_path
):
    files_before = list_data_files(table.path)
    with pytest.raises(PySparkException, match="disk full"):
        table.overwrite(
            table.read().selectExpr(
                "id", "season", "IF(id = 5, raise_error('disk full'), 'z') AS value"
            )
        )
    assert list_data_files(table.path) == files_before
    table.overwrite(table.read().filter("id = 1"))
    assert collect_sorted_rows(table.read()) == [(1, "007", "a")]
    assert [
        list_data_files(archive_dir)
        for archive_dir in (tmp_path / "_replaced").iterdir()
    ] == [files_before]


def test_overwrite_interrupted_during_swap_is_completed_by_next_run(
    spark, table, monkeypatch
):
    def fail_before_publishing_draft(
        session, source, destination, publish=folders.publish
    ):
        if destination == table.path:
            raise InterruptedError
        publish(session, source, destination)

    folders.make_folder(spark, f"{table.path}.draft-unfinished")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(folders, "publish", fail_before_publishing_draft)
        table.overwrite(table.read().filter("id = 1"))
    assert not folders.exists(spark, table.path)
    table.start_from(make_df(spark, COLUMNS, [(9, "seed", "z")]))
    assert collect_sorted_rows(table.read()) == [(1, "007", "a")]


@pytest.mark.parametrize("step", [1, -1], ids=["stores first", "imports first"])
def test_jobs_sharing_output_dir_do_not_interfere(spark, awkward_dir, tmp_path, step):
    job_queries = [
        (maintenance.player_totals_upsert, maintenance_sql.PLAYER_TOTALS_UPSERT),
        (maintenance.game_log_append, maintenance_sql.GAME_LOG_APPEND),
        (maintenance.box_score_load, maintenance_sql.BOX_SCORE_LOAD),
        (ingest.season_ingest, ingest_sql.SEASON_INGEST),
        (exchange.csv_import, exchange_sql.CSV_IMPORT),
    ]
    results = [
        (job(spark, awkward_dir, str(tmp_path)), query)
        for job, query in job_queries[::step]
    ]
    for result_df, query in results:
        assert_matches_sql(result_df, awkward_dir, query)


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = list_data_files(table.path)
    table.upsert(make_df(spark, COLUMNS, [(2, "007", None), (6, "new", "f")]), ["id"])
    assert collect_sorted_rows(table.read(), "id", "value") == [
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, "d"),
        (5, "e"),
        (6, "f"),
    ]
    assert {path.parts[0] for path in files_before ^ list_data_files(table.path)} == {
        "season=007",
        "season=new",
    }


@pytest.mark.parametrize("renames", range(4))
def test_interrupted_upsert_is_atomic_across_partitions(
    spark, table, monkeypatch, renames
):
    def fail_after_n_renames(
        *args, publish=folders.publish, remaining_renames=iter(range(renames))
    ):
        if next(remaining_renames, None) is None:
            raise InterruptedError
        publish(*args)

    original_rows = collect_sorted_rows(table.read())
    updates = [(2, "007", "B"), (4, None, "D"), (6, "new", "F")]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(folders, "publish", fail_after_n_renames)
        table.upsert(make_df(spark, COLUMNS, updates), ["id"])
    # The first rename publishes the manifest, which commits the upsert.
    expected = sorted(original_rows[::2] + updates) if renames else original_rows
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(read_parquet(spark, table.path, COLUMNS))
        == expected
    )
    table.append(make_df(spark, COLUMNS, [(7, "later", "g")]))
    parquet_rows = collect_sorted_rows(spark.read.parquet(table.path), "id", "value")
    assert (
        parquet_rows
        == collect_sorted_rows(table.read(), "id", "value")
        == [*(row[::2] for row in expected), (7, "g")]
    )


def test_commit_from_stale_manifest_is_rejected(spark, table):
    stale_manifest = table.manifest()
    table.append(make_df(spark, COLUMNS, [(6, "007", "f")]))
    with pytest.raises(FolderInUse, match="Another writer"):
        stale_manifest.commit(generate_commit_name(2), {})
    assert table.read().count() == 6


def test_compaction_preserves_rows_and_skips_large_old_delta(spark, tmp_path):
    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    counts = LayeredTable.at(
        spark,
        str(tmp_path / "counts"),
        {"id": "bigint", "n": "bigint"},
        F.lit(0),
        sum_counts,
    )
    counts.add(spark.range(50_000).withColumn("n", F.lit(1)))
    initial_files = list_data_files(counts.deltas.path)
    for _ in range(5):
        counts.add(spark.range(2).withColumn("n", F.lit(10)))
    assert collect_sorted_rows(counts.read().groupBy("n").count()) == [
        (1, 49_998),
        (51, 2),
    ]
    assert len(
        counts.deltas.manifest().layers
    ) == 3 and initial_files < list_data_files(counts.deltas.path)


def test_compaction_bounds_delta_count_and_write_amplification():
    layer_sizes, rows_rewritten = {}, 0
    for version in range(10_000):
        layer_sizes[Layer("a", generate_commit_name(version))] = 1
        if layers_to_compact := select_layers_to_compact(layer_sizes):
            layer_sizes[layers_to_compact[-1]] = sum(
                map(layer_sizes.pop, layers_to_compact)
            )
            rows_rewritten += layer_sizes[layers_to_compact[-1]]
        assert len(layer_sizes) <= 21
    assert sum(layer_sizes.values()) == 10_000 and rows_rewritten < 6 * 10_000


def test_partitions_can_be_replaced_and_emptied(spark, table):
    table.replace_partitions(
        make_df(spark, COLUMNS, [(2, "007", "b"), (3, "new", "c")]),
        emptied=["", None, "x/y %"],
    )
    assert collect_sorted_rows(table.read()) == [(2, "007", "b"), (3, "new", "c")]


def test_games_are_loaded_once_from_first_non_empty_payload(load):
    first_batch = [
        make_box_payload(1, 1, []),
        make_box_payload(2, 1, [10, 10]),
        make_box_payload(3, 2, [20]),
        make_box_payload(4, 9, [90]),
    ]
    second_batch = [
        make_box_payload(5, 2, [21]),
        (6, "3", datetime(2023, 7, 10), "<html>"),
        make_box_payload(7, 3, [30, None]),
    ]
    load(*first_batch)
    expected_players = [
        ("player", 1, 10, 2),
        ("player", 1, 10, 2),
        ("player", 2, 20, 3),
        ("player", 3, 30, 7),
    ]
    expected_teams = [("team", 1, None, 1), ("team", 2, None, 3), ("team", 3, None, 7)]
    assert (
        load(*second_batch)
        == load(*first_batch, *second_batch)
        == expected_players + expected_teams
    )
    assert collect_sorted_rows(
        load.store.quarantine.table.read(), "payload_id", "reason"
    ) == [(6, "bad_json"), (7, "missing_key")]


def test_rerun_completes_load_interrupted_between_player_and_team_writes(spark, load):
    columns = {"game_id": "string", "player_id": "int", "payload_id": "int"}
    load.store.players.append(make_df(spark, columns, [("0000000001", 10, 1)]))
    assert load(make_box_payload(1, 1, [10])) == [
        ("player", 1, 10, 1),
        ("team", 1, None, 1),
    ]


def test_load_interrupted_before_quarantine_write_does_not_lose_rejected_rows(
    load, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Quarantine, "add", stop)
        load(make_box_payload(1, 1, [10, None]))
    assert load(make_box_payload(1, 1, [10, None])) == [
        ("player", 1, 10, 1),
        ("team", 1, None, 1),
    ]
    assert collect_sorted_rows(
        load.store.quarantine.table.read(), "payload_id", "row_pos"
    ) == [(1, 1)]


def test_rerun_completes_partial_quarantine_write(spark, load):
    quarantine_table = load.store.quarantine.table
    quarantine_table.append(
        make_df(
            spark,
            quarantine_table.columns,
            [{"payload_id": 1, "target": "player", "row_pos": 1}],
        )
    )
    load(make_box_payload(1, 1, [10, None, None]))
    assert collect_sorted_rows(quarantine_table.read(), "payload_id", "row_pos") == [
        (1, 1),
        (1, 2),
    ]


def test_reload_rebuilds_tables_from_latest_payloads(load):
    load(make_box_payload(1, 1, [10]), make_box_payload(2, 2, [20]))
    new_payloads = [
        make_box_payload(3, 1, [11], hour=5),
        make_box_payload(4, 1, [12], hour=4),
        make_box_payload(5, 1, [], hour=6),
    ]
    assert load(*new_payloads, reload=True) == [
        ("player", 1, 11, 3),
        ("team", 1, None, 5),
    ]


def test_row_ordinals_start_at_zero_for_empty_game_log(spark, tmp_path):
    store = GameLogStore.in_folder(spark, str(tmp_path))
    payloads = [
        (
            payload_id,
            "game_logs",
            "1999-00",
            None,
            awkward.FETCH_START_TIME,
            make_response_body((["GAME_ID", "TEAM_ID"], rows)),
        )
        for payload_id, rows in ((2, [["7", 1]]), (1, [["8", 1], ["07", 1], [None, 1]]))
    ]
    quarantine = Quarantine.for_seasons(spark, str(tmp_path))
    load_seasons(
        make_df(spark, schemas.SEASON_PAYLOADS, payloads),
        SeasonRange(),
        [store],
        quarantine,
    )
    assert collect_sorted_rows(
        quarantine.table.read(), "payload_id", "row_pos", "reason"
    ) == [(1, 2, "missing_key")]
    log_rows = collect_sorted_rows(
        store.table.read(), "row_ord", "game_id", "payload_id"
    )
    assert log_rows == [(0, "0000000008", 1), (1, "0000000007", 1)]


def test_interrupted_merge_leaves_game_log_and_row_ordinals_unchanged(
    spark, tmp_path, monkeypatch
):
    store = GameLogStore.in_folder(spark, str(tmp_path))
    seed_row = {"row_ord": 40, "game_id": "1", "team_id": 1, "season": "1997-98"}
    store.start_from(make_df(spark, schemas.GAME_LOGS, [seed_row]))
    rows_by_season = {"1999-00": [["1", 1], ["2", 1]], "2000-01": [["3", 1]]}
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(folders, "publish", stop)
        merge_game_logs(store, tmp_path, 1, rows_by_season)
    assert collect_sorted_rows(store.table.read(), "row_ord") == [(40,)]
    merge_game_logs(store, tmp_path, 1, rows_by_season)
    merge_game_logs(store, tmp_path, 3, {"1999-00": [["2", 1], ["4", 1]]})
    logs_df = store.table.read().selectExpr("row_ord", "int(game_id)")
    assert collect_sorted_rows(logs_df) == [(40, 1), (41, 2), (42, 3), (43, 4)]


def test_merge_does_not_shuffle_stored_game_log(spark, event_log, tmp_path):
    store = GameLogStore.in_folder(spark, str(tmp_path))
    store.start_from(
        spark.range(200_000).selectExpr(
            "id row_ord", "string(id) game_id", "1 team_id", "'x' season"
        )
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), task_metrics(
        spark, event_log
    ) as metrics:
        merge_game_logs(
            store, tmp_path, 1, {"1999-00": [["0", 1], ["199999", 1], ["199999", 2]]}
        )
    assert collect_sorted_rows(
        store.table.read().filter("payload_id = 1"), "row_ord", "team_id"
    ) == [(200_000, 2)]
    assert total_shuffle_bytes(metrics) < 20_000


@pytest.mark.parametrize(
    "job",
    [
        ingest.season_ingest,
        maintenance.box_score_load,
        maintenance.box_score_compaction,
        maintenance.player_totals_upsert,
        maintenance.game_log_append,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    assert collect_sorted_rows(
        job(spark, awkward_dir, str(tmp_path))
    ) == collect_sorted_rows(job(spark, awkward_dir, str(tmp_path)))


def test_corrections_apply_only_reported_changes(spark, awkward_dir, tmp_path):
    def read_pie_by_key():
        return {
            row[:2]: row[2]
            for row in collect_sorted_rows(
                spark.read.parquet(str(path)), "game_id", "player_id", "pie"
            )
        }

    path = tmp_path / "stored" / "compact_player_box_scores.parquet"
    maintenance.box_score_compaction(spark, awkward_dir, str(tmp_path))
    expected = read_pie_by_key()
    for change in maintenance.box_score_corrections(
        spark, awkward_dir, str(tmp_path)
    ).collect():
        expected[change[:2]] = change.new_pie
        if change.outcome == "removed":
            del expected[change[:2]]
    assert read_pie_by_key() == expected
    assert maintenance.box_score_corrections(
        spark, awkward_dir, str(tmp_path)
    ).isEmpty()
    assert read_pie_by_key() == expected


def test_refresh_recomputes_only_affected_seasons_even_after_interruption(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_args, **_kwargs):
        raise KeyboardInterrupt

    tables = awkward.tables() | {"box_payloads": []}
    output_dir = str(tmp_path / "out")
    zero_minutes_body = make_response_body(
        (
            ["PLAYER_ID", "TEAM_ID", "MIN"],
            [[player_id, 1, 0] for player_id in range(len(awkward.NAMES))],
        )
    )
    payloads = [row for row in tables["season_payloads"] if row[2] == "2021-22"]
    payloads.append(
        (
            999,
            "player_totals",
            "1998-99",
            "Pre All-Star",
            awkward.FETCH_START_TIME,
            zero_minutes_body,
        )
    )
    maintenance.ratings_refresh(
        spark,
        write_tables(tmp_path / "before", tables | {"season_payloads": []}),
        output_dir,
    )
    files_before = list_data_files(f"{output_dir}/refresh/player_ratings.parquet")

    data_dir = write_tables(tmp_path / "after", tables | {"season_payloads": payloads})
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(maintenance.League, "limited_to", interrupt)
        maintenance.ratings_refresh(spark, data_dir, output_dir)
    assert_matches_sql(
        maintenance.ratings_refresh(spark, data_dir, output_dir),
        data_dir,
        maintenance_sql.RATINGS_REFRESH,
    )
    files_after = list_data_files(f"{output_dir}/refresh/player_ratings.parquet")
    assert {path.parts[0] for path in files_before ^ files_after} == {
        "season=1998-99",
        "season=2021-22",
    }

    columns = ("player_id", "season", "per", "ws")
    rerun_rows = collect_sorted_rows(
        maintenance.ratings_refresh(spark, data_dir, output_dir), *columns
    )
    assert_same_rows(
        rerun_rows,
        collect_sorted_rows(
            run_sql(data_dir, maintenance_sql.RATINGS_REFRESH), *columns
        ),
    )
    assert (
        list_data_files(f"{output_dir}/refresh/player_ratings.parquet") == files_after
    )


def test_refresh_reads_only_seasons_with_new_payloads(spark, event_log, tmp_path):
    def refresh_and_count_reads(run_name, **payload_tables):
        data_dir = write_tables(tmp_path / run_name, tables | payload_tables)
        with task_metrics(spark, event_log) as metrics:
            refreshed_df = maintenance.ratings_refresh(
                spark, data_dir, str(tmp_path / "out")
            )
        assert_matches_sql(refreshed_df, data_dir, maintenance_sql.RATINGS_REFRESH)
        return total_records_read(metrics)

    n_bulk_rows = 30_000
    tables = awkward.tables() | {"season_payloads": [], "box_payloads": []}
    tables["game_logs"] += [
        (10_000 + i, "777", 1, "2010-01-05", "2009-10") for i in range(n_bulk_rows)
    ]
    tables["game_logs"].append((9_999, "778", 1, "2021-01-05", "2020-21"))
    tables["player_box_scores"] += n_bulk_rows * [
        dict(game_id="777", team_id=1, player_id=1, loaded_at=awkward.FETCH_START_TIME)
    ]
    totals_body = make_response_body(
        (["PLAYER_ID", "TEAM_ID", "MIN"], [[0, awkward.TEAMS[0], 5]])
    )
    new_payloads = {
        "season_payloads": [
            (
                1,
                "player_totals",
                "2020-21",
                "Pre All-Star",
                awkward.FETCH_START_TIME,
                totals_body,
            )
        ],
        "box_payloads": [make_box_payload(1, 778, [0, 1, 2])],
    }
    assert refresh_and_count_reads("first") > n_bulk_rows
    assert refresh_and_count_reads("news", **new_payloads) < n_bulk_rows / 3
    assert refresh_and_count_reads("idle", **new_payloads) < 2 * len(
        tables["player_totals"]
    )


BULK_GAMES, BULK_ROWS = 600, 24_000


@pytest.fixture
def bulk_tables(spark, monkeypatch):
    """Yield tables with too many games to broadcast, where a quarter of each game's box scores match the game log."""
    monkeypatch.setattr(runtime, "MAX_BROADCAST_KEYS", 10)
    box_rows = [
        dict(
            game_id=str(i // 40),
            team_id=i % 4,
            player_id=i % 40,
            pie=i % 40,
            loaded_at=awkward.FETCH_START_TIME,
        )
        for i in range(BULK_ROWS)
    ]
    log_rows = [
        (game_id, f"{game_id:010d}", 1, "2010-01-05", "2009-10")
        for game_id in range(BULK_GAMES)
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield {"game_logs": log_rows, "player_box_scores": box_rows}


def total_shuffle_records(metrics):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for tasks in metrics.values()
        for task in tasks
    )


def test_storing_shuffles_box_scores_once_and_rates_shuffle_only_matched_rows(
    spark, event_log, tmp_path, bulk_tables
):
    logs_df, boxes_df = (
        make_df(spark, schema, bulk_tables[schema.name])
        for schema in (schemas.GAME_LOGS, schemas.PLAYER_BOX_SCORES)
    )
    store = BoxScoreStore.in_folder(spark, str(tmp_path))
    with task_metrics(spark, event_log) as write_metrics:
        store.start_from(boxes_df, make_df(spark, schemas.TEAM_BOX_SCORES, []), logs_df)
    with task_metrics(spark, event_log) as rate_metrics:
        rate_rows = collect_sorted_rows(
            rates.player_rates(store.covering(["2009-10"])[0], logs_df),
            "player_id",
            "box_rows",
            "pie",
        )
    assert_same_rows(
        rate_rows,
        [(player_id, BULK_GAMES, float(player_id)) for player_id in range(1, 40, 4)],
    )
    assert store.players.read_partitions(["2009-10"]).count() == BULK_ROWS
    assert (
        total_shuffle_records(write_metrics) < 1.2 * BULK_ROWS
        and total_shuffle_records(rate_metrics) < 0.5 * BULK_ROWS
    )


def test_corrections_do_not_shuffle_unchanged_games(
    spark, event_log, tmp_path, bulk_tables
):
    payloads = [
        make_box_payload(game_id, game_id, range(30))
        for game_id in range(BULK_GAMES - 2, BULK_GAMES + 20)
    ]
    data_dir = write_tables(tmp_path / "data", bulk_tables | {"box_payloads": payloads})
    output_dir = str(tmp_path / "out")
    with task_metrics(spark, event_log) as compaction_metrics:
        maintenance.box_score_compaction(spark, data_dir, output_dir)
    with task_metrics(spark, event_log) as correction_metrics:
        outcomes = collect_sorted_rows(
            maintenance.box_score_corrections(spark, data_dir, output_dir), "outcome"
        )
    assert outcomes == 60 * [("changed",)] + 20 * [("removed",)]
    assert (
        spark.read.parquet(
            f"{output_dir}/stored/compact_player_box_scores.parquet"
        ).count()
        == BULK_ROWS - 20
    )
    assert (
        total_shuffle_records(compaction_metrics) < 2.2 * BULK_ROWS
        and total_shuffle_records(correction_metrics) < 0.2 * BULK_ROWS
    )
