"""Tests for report operators, using small datasets with hand-computed expected results."""

from datetime import date, datetime

import pytest

from rimcast import schemas
from rimcast.operators import defense, drift, quality, ratings, trends
from tests.support import assert_same_rows, make_df, collect_sorted_rows

COLUMNS = {
    "player_id": "bigint",
    "season": "string",
    "season_year": "int",
    "player_name": "string",
}
COLUMNS |= {
    "team_id": "bigint",
    "mins": "double",
    "pts": "bigint",
    "per": "double",
    "ws": "double",
    "selected": "int",
}
FIRST = "1999-00"
SECOND = "2000-01"
FOURTH = "2002-03"


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (1, FIRST, 2000, "Al", 7, 100.0, 50, 20.0, 3.0, 1),
        (1, SECOND, 2001, "Al", 8, 300.0, 90, 12.0, 3.0, 1),
        (1, FOURTH, 2003, "Alan", 8, 600.0, None, None, 1.0, 1),
        (2, FIRST, 2000, "Bo", 7, 200.0, 80, 20.0, 3.0, 0),
        (3, FIRST, 2000, "Cy", 9, 99.0, 60, 40.0, None, 0),
    ]
    return make_df(spark, COLUMNS, rows)


def test_career_summary_weights_by_minutes_and_picks_earliest_best_season(training):
    assert collect_sorted_rows(trends.summarize_careers(training)) == [
        (1, "Alan", FIRST, FOURTH, FIRST, 3, 2, 3, 140, 7.0, 14.0),
        (2, "Bo", FIRST, FIRST, FIRST, 1, 1, 0, 80, 3.0, 20.0),
        (3, "Cy", FIRST, FIRST, None, 1, 1, 0, 60, None, 40.0),
    ]


def test_season_gap_resets_yearly_changes_and_streaks(training):
    assert collect_sorted_rows(
        trends.compute_yearly_changes(training.filter("player_id = 1"))
    ) == [
        (1, FIRST, None, None, None, 1, 1),
        (1, SECOND, -8.0, 0.0, True, 1, 2),
        (1, FOURTH, None, None, None, 1, 1),
    ]


def test_season_leaders_require_min_minutes_and_break_ties_by_id(training):
    leaders_df = trends.rank_season_leaders(
        training, ["per", "pts"], places=1, min_minutes=100
    )
    assert collect_sorted_rows(
        leaders_df, "season", "metric", "player_id", "metric_value"
    ) == [
        (FIRST, "per", 1, 20.0),
        (FIRST, "pts", 2, 80.0),
        (SECOND, "per", 1, 12.0),
        (SECOND, "pts", 1, 90.0),
    ]


def test_team_contributions_sum_win_shares_and_join_win_loss_record(spark, training):
    columns = {
        "team_id": "bigint",
        "season": "string",
        "wins": "bigint",
        "losses": "bigint",
    }
    teams_df = trends.compute_team_contributions(
        training.filter("season_year = 2000"),
        make_df(spark, columns, [(7, FIRST, 5, 2)]),
    )
    assert collect_sorted_rows(teams_df) == [
        (7, FIRST, 2, 6.0, 1, 5, 2),
        (9, FIRST, 1, None, None, 0, 0),
    ]


def test_rolling_form_breaks_ties_by_other_rates_and_keeps_null_players_and_seasons(
    spark,
):
    early = datetime(2000, 2, 1)
    late = datetime(2000, 2, 2)
    game_rows = [(f"{day:010d}", 7, date(2000, 1, day), FIRST) for day in (1, 2, 3, 4)]
    game_rows += [
        ("0000000005", 7, date(2000, 1, 5), None),
        ("0000000006", 7, None, FIRST),
        (None, *game_rows[0][1:]),
    ]
    revisions = [
        *[
            ("1", 1, early, 9.0, 0.9),
            ("01", 1, late, 1.0, 0.25),
            ("1", 1, None, 9.0, 0.9),
        ],
        *[("2", 1, late, 1.0, 0.9), ("2", 1, late, 2.0, 0.75)],
        *[("3", 1, late, 1.0, 0.9), ("3", 1, late, 2.0, None)],
        *[("4", 1, early, 1.0, 0.9), ("4", 1, late, 1.0, float("nan"))],
        *[("1", None, None, None, 0.9), ("1", None, None, 1.0, 0.5)],
        *[(game_id, 1, late, 1.0, 0.125) for game_id in ("5", "6", "unlisted", None)],
    ]
    box_rows = [
        dict(zip(("game_id", "player_id", "loaded_at", "poss", "pie"), row))
        for row in revisions * 2
    ]
    games_df = make_df(spark, schemas.CLEANED_GAME_LOGS, game_rows)
    assert collect_sorted_rows(
        trends.compute_rolling_form(
            make_df(spark, schemas.PLAYER_BOX_SCORES, box_rows), games_df
        ).drop("game_date")
    ) == [
        (1, "0000000001", FIRST, 1, 0.25, 0.25, 0.25),
        (1, "0000000002", FIRST, 2, 0.75, 0.5, 0.5),
        (1, "0000000005", None, 1, 0.125, 0.125, 0.125),
        (None, "0000000001", FIRST, 1, 0.5, 0.5, 0.5),
    ]
    assert trends.compute_rolling_form(
        make_df(spark, schemas.PLAYER_BOX_SCORES, []), games_df
    ).isEmpty()


def test_low_minutes_outlier_barely_affects_weighted_mean(spark):
    player_rows = [(FIRST, 99.0, 0.2), (FIRST, 1.0, 5.2)]
    efficiency_df = make_df(
        spark, {"season": "string", "mins": "double", "aper": "double"}, player_rows
    )
    rescaled_df = ratings.rescale_efficiency(
        efficiency_df, "mean", "per", weight="mins"
    )
    assert_same_rows(
        collect_sorted_rows(rescaled_df, "mean", "per"), [(0.25, 12.0), (0.25, 312.0)]
    )


def test_team_totals_are_reconciled_with_player_totals(spark):
    def make_totals_df(schema, rows):
        return make_df(
            spark,
            schema,
            [
                dict(team_id=team_id, season=FIRST, pts=pts, mins=mins)
                for team_id, pts, mins in rows
            ],
        )

    players_df = make_totals_df(
        schemas.PLAYER_TOTALS,
        [(1, 60, 10.0), (1, 40, 30.0), (2, 70, 5.0), (3, 9, 1.0), (5, 9, 1.0)],
    )
    teams_df = make_totals_df(
        schemas.TEAM_TOTALS,
        [(1, 100, 80.0), (2, 100, 0.0), (4, 100, 50.0), (5, None, 1.0)],
    )
    assert collect_sorted_rows(
        quality.reconcile_totals(players_df, teams_df),
        "team_id",
        "pts_gap",
        "mins_ratio",
        "status",
    ) == [
        (1, 0, 0.5, "match"),
        (2, 30, None, "mismatch"),
        (3, None, None, "no_team_row"),
        (4, 100, 0.0, "no_players"),
        (5, None, 1.0, "unknown"),
    ]


def test_points_allowed_count_only_listed_games_with_two_scores(spark):
    team_scores = [
        (1, 7, 90),
        (1, 8, 80),
        (1, 8, 1),
        (2, 7, 70),
        (2, 9, 100),
        (3, 7, 50),
        (3, 8, None),
        (4, 7, 1),
        (4, 8, 1),
    ]
    log_rows = [
        dict(row_ord=i, game_id=str(game_id), team_id=team_id, pts=pts)
        for i, (game_id, team_id, pts) in enumerate(team_scores)
    ]
    games_df = make_df(
        spark,
        {"game_id": "string", "season": "string"},
        [(f"{game_id:010d}", FIRST) for game_id in (1, 2, 3)],
    )
    points_allowed_df = defense.compute_points_allowed(
        make_df(spark, schemas.GAME_LOGS, log_rows), games_df
    )
    assert collect_sorted_rows(points_allowed_df) == [
        (7, FIRST, 2, 90.0),
        (8, FIRST, 1, 90.0),
        (9, FIRST, 1, 70.0),
    ]


def test_drift_is_max_distance_between_cumulative_distributions(spark):
    rows = [(1, 1.0, 5.0), (1, 2.0, 9.0), (0, 2.0, 5.0), (0, 3.0, 5.0 + 1e-12)]
    samples_df = make_df(
        spark, {"new": "int", "x": "double", "y": "double"}, rows
    ).selectExpr("new = 1 AS is_new", "x", "y")
    assert collect_sorted_rows(
        drift.compute_distribution_drift(samples_df, "xy", "is_new")
    ) == [("x", 2, 2, 0.5, 1, 0), ("y", 2, 2, 0.5, 0, 1)]
    assert collect_sorted_rows(
        drift.compute_distribution_drift(samples_df.filter("is_new"), "x", "is_new")
    ) == [("x", 2, 0, None, None, None)]
