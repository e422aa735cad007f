"""Test jobs against hand-computed results for a few synthetic responses and pages."""

from datetime import datetime

from rimcast import schemas
from rimcast.plans import handover, ingest, labels
from rimcast.settings import DEFAULTS
from rimcast.sources.exports import write_csv
from tests.support import (
    assert_same_rows,
    make_df,
    make_response_body,
    collect_sorted_rows,
    write_tables,
)


def make_roster_page(*cells, note=""):
    rows = "".join(f"<tr><td>{cell}</td></tr>" for cell in cells)
    return f"<table></table><table>{rows}</table><table></table><li>Did not play: {note}</li>"


def test_link_audit_checks_label_matches_against_linked_player_ids(spark, tmp_path):
    html = make_roster_page(
        '<a href="/people/1.html">Al Ash</a>',
        "<A data-href='/people/9.html' title=' href=x>' HREF = '/people/Ab.html'>Bo</A> <a href=/people/1.html>Birch",
        "<a href=/people/2.html>Cy Cedar</a>",
        '<a href="/people/fffffffffffffff.html">Di Date</a>',
        '<a href="/people/1.html#top">Ed Elm</a>',
        '<a name="first"></a><a href="/people/1.html">Al Ash</a>',
        note='<a href="/people/4.html">Flo Fir</a>',
    )
    names_by_id = {1: "Al Ash", 0xAB: "Bö Birch", 2: "Cy Cedar", 3: "Cy Cedar", 4: None}
    tables = {
        "roster_pages": [(1, 2000, html), (2, 2000, html)],
        "player_totals": [
            (player_id, "1999-00", name, 7) for player_id, name in names_by_id.items()
        ],
    }
    assert_same_rows(
        collect_sorted_rows(
            labels.label_link_audit(spark, write_tables(tmp_path, tables))
        ),
        [
            (2000, "Al Ash", 1, "Al Ash", 1, "right"),
            (2000, "Al Ash", None, None, 1, "no_link"),
            (2000, "Bo Birch", 171, "Bö Birch", None, "missed"),
            (2000, "Cy Cedar", 2, "Cy Cedar", 3, "wrong_player"),
            (2000, "Di Date", 2**60 - 1, None, None, "unknown_player"),
            (2000, "Ed Elm", None, None, None, "no_link"),
            (2000, "Flo Fir", 4, None, None, "missed"),
        ],
    )


def test_extra_column_values_are_preserved_with_row_keys(spark, tmp_path):
    fetched_at = datetime(2023, 7, 10)
    team_rows = [[7, 900, 3, "Oak"], [None, 1, 1, "Elm"], [8, 5, "4.5", "n/a"]]
    totals_body = make_response_body((["TEAM_ID", "PTS", "RANK", "CITY"], team_rows))
    box_score_body = make_response_body(
        (["TEAM_ID", "PLAYER_ID", "SEAT"], [[7, 1, -2.5]]),
        (["TEAM_ID", "PACE"], [[7, 99]]),
    )
    tables = {
        "season_payloads": [
            (1, "team_totals", "1999-00", "Pre All-Star", fetched_at, totals_body)
        ],
        "box_payloads": [(2, "42", fetched_at, box_score_body)],
    }
    assert_same_rows(
        collect_sorted_rows(
            ingest.feed_extra_columns(spark, write_tables(tmp_path, tables)).drop(
                "feed"
            )
        ),
        [
            ("team_totals", 1, 0, None, 7, None, "RANK", None, 3.0),
            ("team_totals", 1, 0, None, 7, None, "CITY", "Oak", None),
            ("team_totals", 1, 2, None, 8, None, "RANK", "4.5", 4.5),
            ("team_totals", 1, 2, None, 8, None, "CITY", "n/a", None),
            ("player", 2, 0, "0000000042", 7, 1, "SEAT", None, -2.5),
        ],
    )


def test_stored_features_are_relabelled_from_roster_pages(spark, tmp_path):
    names = ["Al Ash", "Bo Birch", "Cy Cedar", "Di Date", "Al Ash"]
    features_df = make_df(
        spark,
        schemas.FEATURE_COLUMNS,
        [("1999-00", *player) for player in enumerate(names)],
    )
    write_csv(features_df, str(tmp_path / "features.csv"))
    tables = {
        "roster_pages": [
            (1, 2000, make_roster_page("Ál Ash", note="<a>Bo Birch</a>")),
            (2, 2001, make_roster_page("Di Date")),
        ],
        "selections": [("Bo Birch", 2000), ("Cy Cedar", 2000)],
    }
    settings = DEFAULTS.starting_from(feature_table=str(tmp_path / "features.csv"))
    relabelled_df = handover.relabel_stored_features(
        spark, write_tables(tmp_path / "data", tables), settings=settings
    )
    assert collect_sorted_rows(
        relabelled_df, "player_id", "selected", "old_selected", "label_change"
    ) == [
        (1, 1, 1, "same"),
        (2, 0, 1, "lost"),
        (3, 0, 0, "same"),
        (4, 1, 0, "gained"),
    ]
