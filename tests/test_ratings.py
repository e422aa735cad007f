"""Test player ratings and their upstream and downstream jobs on a worked example."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from rimcast import schemas
from rimcast.plans import audits, features, games, ratings
from rimcast.settings import GameWindow, Settings
from rimcast.sources.tables import InvalidInputError
from tests.support import read_csv_lines, collect_sorted_rows, write_tables

SEASON, LOADED = "1999-00", datetime(2000, 1, 1)

# gp, mins, fgm, fga, fg3m, ftm, fta, oreb, reb, ast, tov, pf, pts
TEAMS = {
    1: (50, 12000.0, 1900, 4100, 300, 900, 1200, 600, 2150, 1150, 720, 1050, 5000),
    2: (50, 12000.0, 1800, 4000, 250, 850, 1150, 550, 2100, 1050, 760, 1100, 4700),
}

# team, mins, fgm, fga, fg3m, ftm, fta, oreb, reb, ast, stl, blk, tov, pf, pts
PLAYERS = {
    1: (1, 1900.0, 480, 980, 70, 300, 370, 80, 380, 280, 75, 35, 150, 120, 1330),
    2: (2, 1500.0, 250, 520, 10, 110, 170, 150, 470, 90, 40, 80, 95, 160, 620),
    3: (1, 200.0, 20, 50, 8, 0, 0, 5, 25, 15, 6, 1, 10, 22, 48),
    4: (2, 20.0, 0, 0, 0, 1, 2, 1, 4, 1, 0, 1, 1, 3, 1),
    5: (1, 0.0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    6: (2, 600.0, 50, 190, 10, 20, 40, 10, 60, 40, 15, 3, 60, 70, 130),
    7: (9, 900.0, 100, 220, 20, 40, 50, 20, 100, 80, 20, 5, 40, 60, 260),
    8: (2, 900.0, 100, 220, 20, 40, 50, 20, 100, 80, 20, 5, 40, 60, 260),
}


def make_example_tables():
    """Build inputs where each team is logged first in one game and player 8 only plays for the team logged second."""
    return {
        "game_logs": [
            (0, "1", 1, "1999-11-02", SEASON),
            (1, "0000000001", 2, "1999-11-02", SEASON),
            (2, "2", 2, "2000-01-09", SEASON),
            (3, "2", 1, "2000-01-09", SEASON),
        ],
        "team_box_scores": [
            ("1", 1, 96.0, 0.30, LOADED),
            ("1", 2, 50.0, 0.9, LOADED),
            ("02", 2, 92.0, 0.27, LOADED),
        ],
        "player_box_scores": [
            dict(
                game_id="1",
                team_id=2 if player == 8 else 1,
                player_id=player,
                ts_pct=rate,
                loaded_at=LOADED,
            )
            for player in PLAYERS
            for rate in (0.4, None, 0.6)
        ],
        "team_totals": [(team, SEASON, *totals) for team, totals in TEAMS.items()],
        "player_totals": [
            (player, SEASON, f"P{player}", team, "ABC", 50, *totals)
            for player, (team, *totals) in PLAYERS.items()
        ],
        "selections": [("P1", 2000), ("P1", 2000), ("P2", 1999), ("Nobody", 2000)],
    }


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), make_example_tables())


def test_league_constants(spark, example_dir):
    league_df = ratings.league_constants(spark, example_dir)
    constants = collect_sorted_rows(
        league_df, "factor", "vop", "drb_pct", "ppp_lg", "ppg_lg", "pace_l"
    )
    assert constants == [
        pytest.approx((0.596360, 1.024937, 0.729412, 0.913887, 97, 94), abs=1e-6)
    ]


def test_ratings_are_ranked_by_win_shares_and_written_in_rank_order(
    spark, example_dir, tmp_path
):
    (tmp_path / "player_ratings.csv").mkdir()
    (tmp_path / "player_ratings.csv" / "part-earlier.csv").write_text(
        "PLAYER_NAME\nStale\n"
    )
    ratings_df = ratings.player_ratings(spark, example_dir, str(tmp_path))
    expected = [
        (1, 1, 36.513832, 11.434820),
        (2, 2, 25.495049, 4.085031),
        (3, 6, -2.496781, -1.808878),
        (4, 3, 9.771991, None),
        (5, 4, 5.715908, None),
    ]
    assert collect_sorted_rows(ratings_df, "ws_rank", "player_id", "per", "ws") == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]
    header, lines = read_csv_lines(tmp_path / "player_ratings.csv")
    assert header == "PLAYER_NAME,PLAYER_ID,SEASON,PER,WS"
    assert [line.split(",")[0] for line in lines] == ["P1", "P2", "P6", "P3", "P4"]


def test_rating_exclusions_report_reasons(spark, example_dir):
    reasons = dict(
        collect_sorted_rows(
            audits.rating_exclusions(spark, example_dir), "player_id", "reason"
        )
    )
    assert reasons == {
        3: "no_attempts",
        4: "no_attempts",
        5: "no_minutes",
        7: "no_team_totals",
        8: "no_box_score",
    }


def test_both_teams_setting_includes_second_logged_team(spark, example_dir):
    settings = Settings(window=GameWindow(both_teams=True))
    assert collect_sorted_rows(
        games.team_season_rates(spark, example_dir, settings), "team_id", "pace"
    ) == [(1, 96.0), (2, 71.0)]
    assert set(
        collect_sorted_rows(
            audits.box_score_coverage(spark, example_dir, settings), "fate"
        )
    ) == {("counted",)}
    assert collect_sorted_rows(
        games.pending_games(spark, example_dir, settings), "game_id"
    ) == [("0000000002",)]


def test_training_table_writes_training_and_prediction_csvs(
    spark, example_dir, tmp_path
):
    training_df = features.training_table(spark, example_dir, str(tmp_path))
    assert collect_sorted_rows(
        training_df.filter("selected = 1"), "player_name", "season_year", "ts_pct"
    ) == [("P1", 2000, 0.5)]
    header, lines = read_csv_lines(tmp_path / "training_table.csv")
    assert header == (
        "SEASON,PLAYER_ID,PLAYER_NAME,TEAM_ID,TEAM_ABBREVIATION,GP,MIN,"
        "PTS,REB,AST,STL,BLK,TOV,FG3M,TS_PCT,USG_PCT,PIE,PER,WS,SEASON_YEAR,AS"
    )
    assert len(lines) == 5
    assert read_csv_lines(tmp_path / "season_to_predict.csv") == (header, [])


def test_null_and_duplicate_keys_fail_validation_before_write(spark, tmp_path):
    tables = make_example_tables()
    tables["team_totals"] *= 2
    tables["team_box_scores"].append(("1", None, 90.0, 0.2, LOADED))
    error_pattern = (
        r"team_box_scores has nulls .*team_totals repeats team_id, season \(2 found\)"
    )
    with pytest.raises(InvalidInputError, match=error_pattern):
        ratings.player_ratings(
            spark, write_tables(tmp_path / "in", tables), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (games.clean_game_logs, schemas.GAME_LOGS, "game_date"),
        (ratings.player_ratings, schemas.PLAYER_TOTALS, "stl"),
        (features.feature_table, schemas.PLAYER_BOX_SCORES, "pie"),
    ],
)
def test_missing_column_fails_validation_before_write(
    spark, tmp_path, job, table, column
):
    path = f"{write_tables(tmp_path, make_example_tables())}/{table.name}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(
        InvalidInputError, match=f"{table.name} lacks the columns {column}"
    ):
        job(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
