"""End-to-end tests for the full pipeline and the CLI."""

from functools import wraps

import pytest

from rimcast import cli, schemas
from rimcast.plans import end_to_end_sql, exchange, features, features_sql, games
from rimcast.plans.end_to_end import FullRun, full_run
from rimcast.plans.league import League
from rimcast.settings import GameWindow, ModelSettings, SeasonRange, Settings
from rimcast.sources import exports
from rimcast.sources.folders import FolderInUse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_lines,
    collect_sorted_rows,
)

FAST_SETTINGS = Settings(model=ModelSettings(trees=10, max_depth=8))


def test_full_run_produces_ratings_labels_and_predictions(spark, data_dir, tmp_path):
    result_df = full_run(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        result_df.drop("predicted"),
        data_dir,
        end_to_end_sql.LABELLED_RATINGS_FROM_RESPONSES,
    )
    assert result_df.filter("(season = '2022-23') = (predicted IS NULL)").isEmpty()
    prediction_lines = read_csv_lines(tmp_path / "final_data" / "predictions.csv")[1]
    assert (
        len(prediction_lines)
        == result_df.filter("season = '2022-23' AND selected + predicted > 0").count()
    )
    assert (
        read_csv_lines(tmp_path / "final_data" / "selections.csv")[0] == "Player,Years"
    )


def test_interrupted_run_resumes_without_recomputing_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    @wraps(FullRun.rate_players)
    def raise_interrupt(_run):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FullRun, "rate_players", raise_interrupt)
        full_run(spark, awkward_dir, str(tmp_path), FAST_SETTINGS)
    files_before_resume = set(tmp_path.rglob("part-*"))
    resumed_df = full_run(spark, awkward_dir, str(tmp_path), FAST_SETTINGS)
    assert files_before_resume and files_before_resume < set(tmp_path.rglob("part-*"))
    assert_matches_sql(
        resumed_df.drop("predicted"),
        awkward_dir,
        end_to_end_sql.LABELLED_RATINGS_FROM_RESPONSES,
    )
    assert_same_rows(
        collect_sorted_rows(resumed_df),
        collect_sorted_rows(full_run(spark, awkward_dir, settings=FAST_SETTINGS)),
    )
    with pytest.raises(FolderInUse, match="trees=10"):
        full_run(spark, awkward_dir, str(tmp_path))
    reject_counts = {
        path.stem: spark.read.parquet(str(path)).count()
        for path in tmp_path.glob("*/rejects/*")
    }
    assert set(reject_counts) == {
        "season_payloads",
        "box_payloads",
        "roster_pages",
    } and all(reject_counts.values())


def test_predictions_are_null_without_prior_seasons(spark, awkward_dir):
    result_df = full_run(
        spark, awkward_dir, settings=Settings(seasons=SeasonRange("2022-23", "2022-23"))
    )
    assert set(collect_sorted_rows(result_df, "season", "predicted")) == {
        ("2022-23", None)
    }


def test_tables_round_trip_through_csv(spark, small_data_dir, tmp_path):
    export_dir = str(tmp_path / "csv")
    import_dir = str(tmp_path / "tables")
    logs_table, *other_tables = schemas.RATING_INPUTS
    league = League(spark, small_data_dir)
    exports.write_indexed_csv(
        league[logs_table],
        f"{export_dir}/{logs_table.name}",
        ["row_ord"],
        list(logs_table.delivered),
    )
    for table in other_tables:
        exports.write_csv(league[table], f"{export_dir}/{table.name}")
    exports.write_csv(
        league[schemas.SELECTIONS], f"{export_dir}/selections", schemas.LABEL_HEADERS
    )

    row_counts = dict(
        exchange.import_csv_folders(spark, export_dir, import_dir).collect()
    )
    assert row_counts == {
        table.name: league[table].count()
        for table in (*schemas.RATING_INPUTS, schemas.SELECTIONS)
    }
    assert_matches_sql(
        features.training_table(spark, import_dir),
        small_data_dir,
        features_sql.TRAINING_TABLE,
    )


def test_cli_passes_settings_and_writes_result(spark, small_data_dir, tmp_path):
    options = ["--output", str(tmp_path), "--months", "3", "4", "--both-teams"]
    cli.main(["clean_game_logs", "--data", small_data_dir, *options])
    settings = Settings(window=GameWindow(months=(3, 4), both_teams=True))
    expected_df = games.clean_game_logs(spark, small_data_dir, settings=settings)
    assert not expected_df.isEmpty()
    for table in ("cleaned_game_logs", "results/clean_game_logs"):
        assert collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{table}.parquet")
        ) == collect_sorted_rows(expected_df)


def test_cli_prints_rows_and_passes_job_specific_options(spark, small_data_dir, capsys):
    cli.main(
        ["label_name_suggestions", "--data", small_data_dir, "--max-distance", "1"]
    )
    distances = {
        line.split("|")[-2].strip()
        for line in capsys.readouterr().out.splitlines()
        if "|" in line
    }
    assert {"distance"} < distances <= {"distance", "0", "1"}


def test_cli_rejects_data_dir_as_output(tmp_path):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["season_ingest", "--data", str(tmp_path), "--output", f"{tmp_path}/"])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for args in [[], *([name] for name in cli.discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
    assert "--target-season" in capsys.readouterr().out
