"""Test run numbering, team stints and player totals history (SCD Type 2) against hand-computed results."""

import random
from datetime import date, datetime
from itertools import groupby

import pytest

from rimcast import schemas
from rimcast.operators.history import build_team_stints
from rimcast.operators.running import with_run_number
from rimcast.plans import maintenance
from rimcast.sources.stored import PartitionedTable
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_df,
    make_response_body,
    collect_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize("piece_rows", [4, 1000], ids=["in pieces", "whole"])
def test_runs_are_numbered_across_chunks(spark, piece_rows):
    rng, expected = random.Random(1), []
    for key, length in enumerate([200, 3, 1, 30]):
        values = [
            value
            for _ in range(length)
            for value in [rng.choice([None, 1, 2])] * rng.choice([1, 1, 9])
        ][:length]
        runs = groupby(enumerate(values), key=lambda entry: entry[1])
        expected += [
            (key, *entry, run_number)
            for run_number, (_, run) in enumerate(runs, 1)
            for entry in run
        ]
    df = make_df(spark, dict.fromkeys(("key", "at", "value"), "int"), expected)
    assert_same_rows(
        collect_sorted_rows(
            with_run_number(df, ["key"], ["at"], ["value"], piece_rows)
        ),
        expected,
    )


def test_returning_to_a_team_starts_a_new_stint(spark):
    game_dates = {
        "1": "2000-01-01",
        "2": "2000-03-02 19:00",
        "3": "2000-03-03",
        "4": "2000-03-00",
        "5": "2000-04-05",
    }
    log_rows = [
        (index, game_id, 7, game_date, "1999-00")
        for index, (game_id, game_date) in enumerate(game_dates.items())
    ]
    box_rows = [
        ("01", 7, 1, 10.0),
        ("2", 7, 1, None),
        ("3", 8, 1, 20.0),
        ("4", 9, 1, 5.0),
        ("5", 7, 1, 10.0),
    ]
    box_scores_df = make_df(
        spark,
        schemas.PLAYER_BOX_SCORES,
        [*box_rows, box_rows[0], ("1", 7, 2, None), ("unlogged", 8, 2, 1.0)],
    )
    totals_df = make_df(spark, schemas.PLAYER_TOTALS, [(1, "1999-00", "Al", 7)])
    assert collect_sorted_rows(
        build_team_stints(
            box_scores_df, make_df(spark, schemas.GAME_LOGS, log_rows), totals_df
        ).drop("season")
    ) == [
        (1, 1, 7, date(2000, 1, 1), date(2000, 3, 2), 2, 10.0, 0.25, True),
        (1, 2, 8, date(2000, 3, 3), date(2000, 3, 3), 1, 20.0, 0.5, False),
        (1, 3, 7, date(2000, 4, 5), date(2000, 4, 5), 1, 10.0, 0.25, True),
        (2, 1, 7, date(2000, 1, 1), date(2000, 1, 1), 1, 0.0, None, None),
    ]


def at(hour):
    return datetime(2023, 7, 10, hour)


def test_stints_use_latest_revision_and_exclude_null_keys(spark):
    log_rows = [(day, str(day), 7, f"2000-01-0{day}", "1999-00") for day in (1, 2, 3)]
    log_rows += [
        (4, "4", 7, "2000-01-04", None),
        (5, None, 7, "2000-01-05", "1999-00"),
        (6, "01", 7, "2001-01-01", "x"),
    ]
    columns = ("game_id", "player_id", "loaded_at", "team_id", "poss", "pace")
    box_rows = [
        ("1", 1, at(1), 9, 99.0),
        ("01", 1, at(2), None, 10.0),
        ("2", 1, at(1), 7, 99.0),
        ("2", 1, at(1), 8, 20.0, 99.0),
        ("2", 1, at(1), 8, 30.0, 1.0),
        ("3", 1, None, 9, 99.0),
        ("3", 1, at(1), 8, float("nan")),
        (None, 1, at(1), 9, 99.0),
        ("4", 1, at(1), 7, 5.0),
        ("1", None, at(1), 7, 5.0),
    ]
    box_scores_df = make_df(
        spark,
        schemas.PLAYER_BOX_SCORES,
        [dict(zip(columns, row)) for row in box_rows * 2],
    )
    totals_df = make_df(spark, schemas.PLAYER_TOTALS, [(1, "1999-00", "Al", 8)])
    assert collect_sorted_rows(
        build_team_stints(
            box_scores_df, make_df(spark, schemas.GAME_LOGS, log_rows), totals_df
        ).drop("season")
    ) == [
        (1, 1, None, date(2000, 1, 1), date(2000, 1, 1), 1, 10.0, 0.25, None),
        (1, 2, 8, date(2000, 1, 2), date(2000, 1, 3), 2, 30.0, 0.75, True),
    ]


def make_totals_payload(payload_id, hour, pts, reb=None):
    body = make_response_body(
        (["PLAYER_ID", "TEAM_ID", "PTS", "REB"], [[1, 7, pts, reb]])
    )
    return payload_id, "player_totals", "1999-00", "Pre All-Star", at(hour), body


def test_late_arriving_payload_splits_version_after_interrupted_load(
    spark, tmp_path, monkeypatch
):
    def load_history(run_name, payloads, loads=1):
        input_dir = write_tables(tmp_path / run_name, {"season_payloads": payloads})
        history_df = maintenance.player_totals_history(
            spark, input_dir, output_dir, loads=loads
        )
        return collect_sorted_rows(
            history_df,
            "version_no",
            "valid_from",
            "valid_to",
            "payload_id",
            "fetches",
            "changed_columns",
        )

    def fail_upsert(*_args):
        raise InterruptedError

    output_dir = str(tmp_path / "out")
    initial_payloads = [
        make_totals_payload(1, 1, 10),
        make_totals_payload(2, 2, 10),
        make_totals_payload(3, 5, 99),
        make_totals_payload(4, 5, 10),
    ]
    assert load_history("first", initial_payloads, loads=2) == [
        (1, at(1), None, 1, 3, [])
    ]
    all_payloads = [*initial_payloads, make_totals_payload(5, 3, 11, reb=4)]
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(PartitionedTable, "upsert", fail_upsert)
        load_history("stopped", all_payloads)
    assert collect_sorted_rows(
        maintenance.player_totals_as_of(spark, output_dir, "2023-07-10T04:00"), "pts"
    ) == [(10,)]

    changed_columns = ["reb", "pts"]
    expected = [
        (1, at(1), at(3), 1, 2, []),
        (2, at(3), at(5), 5, 1, changed_columns),
        (3, at(5), None, 4, 1, changed_columns),
    ]
    assert load_history("resumed", all_payloads) == expected
    files_before = list_data_files(output_dir)
    assert (
        load_history("repeated", all_payloads) == expected
        and list_data_files(output_dir) == files_before
    )
    snapshots = [
        collect_sorted_rows(
            maintenance.player_totals_as_of(spark, output_dir, at(hour).isoformat()),
            "pts",
        )
        for hour in (0, 3, 5)
    ]
    assert snapshots == [[], [(11,)], [(10,)]]
