"""Helpers for building small test tables and comparing results regardless of row order."""

import json
import math
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from rimcast import schemas

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(columns, rows):
    """Build an Arrow table from tuples in column order or from dicts, filling missing columns with nulls."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}),
    )


def make_df(spark, schema, rows):
    """Build a DataFrame whose schema is a table definition or a mapping of column names to SQL types."""
    columns = getattr(schema, "columns", schema)
    return spark.createDataFrame(
        make_arrow_table(columns, rows), schemas.to_ddl(columns)
    )


def write_tables(data_dir, rows_by_table):
    """Write every input table as Parquet and return the directory. Tables not in `rows_by_table` are empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for table in schemas.INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table.columns, rows_by_table.get(table.name, [])),
            f"{data_dir}/{table.name}.parquet",
        )
    return str(data_dir)


def make_response_body(*result_sets):
    """Build a JSON response body from (headers, rows) result sets."""
    return json.dumps(
        {
            "resultSets": [
                {"name": "t", "headers": headers, "rowSet": rows}
                for headers, rows in result_sets
            ]
        }
    )


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        for table in schemas.INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result, *columns):
    """Collect the rows of a DataFrame or Arrow table as tuples, sorted deterministically by value."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not all(map(_is_close, actual_row, expected_row))
    ]
    assert (
        len(actual) == len(expected) and not mismatches
    ), f"{len(actual)} rows for {len(expected)}: {mismatches[:2]}"


def assert_matches_sql(result_df, data_dir, query):
    actual = result_df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names, actual.column_names
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def read_csv_lines(csv_dir):
    """Return the header and data lines of a CSV output directory, in part file order."""
    parts = [
        part.read_text().splitlines() for part in sorted(Path(csv_dir).glob("part-*"))
    ]
    return parts[0][0], [line for part in parts for line in part[1:]]


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def task_metrics(spark, event_log):
    """Yield a mapping of stage ID to metrics for the block's successful tasks, populated when the block exits."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    start_offset = Path(event_log.name).stat().st_size
    metrics_by_stage = defaultdict(list)
    yield metrics_by_stage
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    with open(event_log.name, "rb") as log_file:
        log_file.seek(start_offset)
        for event in (
            json.loads(line)
            for line in log_file
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        ):
            if event["Task End Reason"]["Reason"] == "Success":
                metrics_by_stage[event["Stage ID"]].append(event["Task Metrics"])


def total_records_read(metrics_by_stage):
    """Return the number of records the tasks read from files, including checkpoints."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for tasks in metrics_by_stage.values()
        for task in tasks
    )


def total_shuffle_bytes(metrics_by_stage):
    tasks = (task for stage_tasks in metrics_by_stage.values() for task in stage_tasks)
    return sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)


def total_shuffle_records(metrics_by_stage):
    tasks = (task for stage_tasks in metrics_by_stage.values() for task in stage_tasks)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def total_bytes_written(metrics_by_stage):
    """Return the number of bytes the tasks wrote to output tables."""
    return sum(
        task["Output Metrics"]["Bytes Written"]
        for tasks in metrics_by_stage.values()
        for task in tasks
    )


def list_data_files(directory):
    return {path.relative_to(directory) for path in Path(directory).rglob("part-*")}


def solve_pace(team_games):
    """Compute opponent-adjusted pace with a dense solver from (game, team, season, pace) rows, two per game."""
    games_by_season = defaultdict(lambda: defaultdict(list))
    for game, team, season, pace in team_games:
        games_by_season[season][game].append((team, pace))
    results = []
    for season, games in games_by_season.items():
        team_index = {
            team: i
            for i, team in enumerate(
                {team for pair in games.values() for team, _ in pair}
            )
        }
        matchup_counts, pace_sums = np.zeros(
            (len(team_index), len(team_index))
        ), np.zeros(len(team_index))
        for pair in games.values():
            for (team, pace), (opponent, _) in (pair, pair[::-1]):
                matchup_counts[team_index[team], team_index[opponent]] += 1
                pace_sums[team_index[team]] += pace
        games_played = matchup_counts.sum(axis=1)
        league_mean = pace_sums.sum() / games_played.sum()
        effects = np.linalg.solve(
            matchup_counts + np.diag(games_played + 5),
            pace_sums - games_played * league_mean,
        )
        results += [
            (
                team,
                season,
                int(games_played[i]),
                league_mean,
                pace_sums[i] / games_played[i],
                league_mean + effects[i],
            )
            for team, i in team_index.items()
        ]
    return results


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        round(value, 6) if isinstance(value, float) else math.inf for value in row
    ]
