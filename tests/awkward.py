"""Test data for a small league with many edge cases. All names, responses and corrupted texts are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from itertools import combinations, count

from rimcast import schemas
from tests.support import make_response_body

# Season label to start year: valid labels first, then edge cases for year parsing and folder names.
SEASONS = {
    "1998-99": 1998,
    "1999-00": 1999,
    "2020-21": 2020,
    "2021-22": 2021,
    "2022-23": 2022,
    "2022/23": 2022,
    "pre season: 5%": 2001,
    "": 2002,
}
NAMES = [
    "Ana Ruiz",
    "Bo Lund",
    "Ivo Perčić",
    "Ivo Perčić",
    "Łukasz Großø",
    "Þór Ǽsir",
    "Йован Ильин",
    "Al O'Day Jr.",
    'Cy "Jet" Moss, II',
    " Dee  Fox ",
    "ANA RUIZ",
    "Ana Ruis",
    "Zub Anything",
    "Zub",
    "",
    None,
    None,
    "Bo Lund",
    "Eli\nBreak",
    "Fay Ng",
    "Gus Oak",
    "Hal Pym",
    "Ida Roe",
    "😀 Jo",
]
TEAMS = [3_000_000_000 + number for number in range(4)]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
EDGE_CASE_CELLS = [
    None,
    "",
    "n/a",
    "NaN",
    "12.5",
    "12.0",
    "1e1",
    "7d",
    True,
    [1],
    {"a": 1},
]
EDGE_CASE_DATES = [
    None,
    "",
    "{}-12-00",
    "{}-12-",
    "12/05/{}",
    "{}-12-05T19:30:00",
    "{}-09-30",
    "{}-02-30",
    "{}-1-15",
]
FETCH_START_TIME = datetime(2023, 7, 10, 22, 30)

MALFORMED_BODIES = [
    None,
    "",
    " \n\t",
    "<html>503</html>",
    '{"resultSets": [{"headers": ["A"], "rowSet": [[1]',
    "[]",
    "null",
    "5",
    '{"resultSets": []} trailing',
    '{"resultSets": []},{"resultSets": []}',
    "{'resultSets': []}",
    "{}",
    '{"resultSets": null}',
    '{"resultSets": {}}',
    '{"resultSets": "[]"}',
    '{"resultSets": [5, 6]}',
    '{"resultSets": [{"headers": "A", "rowSet": []}, {"headers": [], "rowSet": []}]}',
    '{"resultSets": [{"headers": [], "rowSet": [[1], 2]}, {"headers": [], "rowSet": []}]}',
    '{"resultSets": [{"headers": [], "rowSet": []}, {"headers": [], "rowSet": [null]}]}',
    '{"resultSets": [{"headers": [], "rowSet": []}]}',
    '{"resultSets": [{"headers": [], "rowSet": []}, {"headers": [], "rowSet": []}, "more"]}',
]


def tables():
    rng = random.Random(7)
    stored_league, api_league, csv_league = (_generate_league(rng) for _ in range(3))
    missing_game_ids = {
        row["game_id"] for row in rng.sample(stored_league["team_box_scores"], 40)
    }
    for name in ("player_box_scores", "team_box_scores"):
        stored_league[name] = [
            row
            for row in stored_league[name]
            if row["game_id"].zfill(10) not in missing_game_ids
        ]
        missing_game_ids = set(sorted(missing_game_ids)[10:])
    years = (1996, 2000, 2021, 2022, 2023)
    selections = [
        (name, year)
        for year in years
        for name in rng.sample([name for name in NAMES if name is not None], 9)
    ]
    misspelled = [
        (name, 2023)
        for name in (
            "Ivo Percic",
            "Lukasz Grosso",
            "Bo Lnud",
            "o Lun",
            "Zubin Vale",
            "X",
            "Jo",
        )
    ]
    return stored_league | {
        "season_payloads": _generate_season_payloads(rng, api_league),
        "box_payloads": _generate_box_payloads(rng, api_league),
        "csv_files": _generate_csv_files(rng, csv_league),
        "roster_pages": _generate_roster_pages(rng),
        "selections": selections + selections[:5] + misspelled,
        "cohort_picks": [
            (1, "scouts"),
            (1, "scouts"),
            (1, "fans"),
            (2, "selected"),
            (3, ""),
            (999, "fans"),
        ],
        "name_aliases": [("Zub", "Zubin Vale"), ("Þór", "Thor Aesir")],
    }


def _generate_league(rng):
    league = {table.name: [] for table in schemas.RATING_INPUTS}
    game_numbers = count(1)
    row_ords = iter(rng.sample(range(-5, 5000), 2000))
    for season, year in SEASONS.items():
        for team_id in TEAMS:
            player_totals = [
                _generate_totals(rng, player_id, team_id, season)
                for player_id in _players(team_id)
                if rng.random() > 0.05
            ]
            team_totals = {
                name: sum(row[name] for row in player_totals)
                for name in ("mins", *schemas.TEAM_COUNTS)
            }
            league["player_totals"] += [
                _maybe_corrupt_row(rng, row) for row in player_totals
            ]
            if rng.random() > 0.08:
                league["team_totals"].append(
                    _maybe_corrupt_row(
                        rng,
                        {"team_id": team_id, "season": season, "gp": 9, **team_totals},
                    )
                )
        for matchup in 2 * list(combinations(TEAMS, 2)):
            _add_game(rng, league, next(game_numbers), matchup, season, year, row_ords)
    return league


def _players(team_id):
    return range(6 * (team_id - TEAMS[0]), 6 * (team_id - TEAMS[0] + 1))


def _generate_totals(rng, player_id, team_id, season):
    counts = {name: rng.randrange(40) for name in schemas.PLAYER_COUNTS}
    counts["fga"], counts["fta"] = (
        2 * counts["fgm"] + rng.randrange(3),
        rng.choice([0, 1, 1, 1, 2]) * counts["ftm"],
    )
    counts["pts"] = 2 * counts["fgm"] + counts["fg3m"] + counts["ftm"]
    profile = {
        "player_id": player_id,
        "season": season,
        "player_name": NAMES[player_id],
        "team_id": team_id,
    }
    return (
        profile
        | counts
        | {
            "team_abbreviation": rng.choice(["AB", "", None]),
            "gp": 9,
            "mins": rng.uniform(1, 400),
        }
    )


def _maybe_corrupt_row(rng, row):
    measures = [
        name
        for name, value in row.items()
        if isinstance(value, int | float) and not name.endswith("_id")
    ]
    name = rng.choice(measures)
    corrupt_value = rng.choice(
        EDGE_CASE_NUMBERS if isinstance(row[name], float) else [None, 0, -3]
    )
    return row | {name: corrupt_value} if rng.random() < 0.2 else row


def _add_game(rng, league, game_number, matchup, season, year, row_ords):
    def generate_game_id():
        return (
            str(10**10 + game_number)
            if game_number % 17 == 0
            else str(game_number).zfill(rng.choice([1, 10, 10]))
        )

    game_date = rng.choice(
        [f"{year}-11-{rng.randrange(10, 14)}", f"{year}-12-01", f"{year + 1}-01-15"]
    )
    for team_id in [*matchup, *rng.choices(TEAMS, k=rng.choice([0, 0, 0, 1]))]:
        if game_number % 23:
            logged_date = (
                rng.choice(EDGE_CASE_DATES) if rng.random() < 0.12 else game_date
            )
            logged_season = "1999-00" if rng.random() < 0.03 else season
            log_fields = (
                next(row_ords),
                generate_game_id(),
                team_id,
                logged_date and logged_date.format(year),
                logged_season,
            )
            result_fields = (rng.choice(["W", "L", "w", None]), 99)
            league["game_logs"].append(
                dict(zip(schemas.GAME_LOGS.columns, log_fields + result_fields))
            )
        key_fields = {"game_id": generate_game_id(), "team_id": team_id}
        for _ in range(rng.choice([1, 1, 1, 2])):
            load_metadata = {
                "loaded_at": FETCH_START_TIME + timedelta(days=rng.randrange(3))
            }
            rates = {"pace": rng.uniform(85, 105), "oreb_pct": rng.random() / 2}
            league["team_box_scores"].append(
                _maybe_corrupt_row(rng, key_fields | rates | load_metadata)
            )
            for player_id in rng.sample(_players(team_id), 5):
                rates = {
                    name: round(rng.uniform(-0.1, 1.1), 2)
                    for name in schemas.PLAYER_RATES
                }
                player_fields = {
                    "player_id": player_id,
                    "note": rng.choice([None, None, None, "", "ill"]),
                }
                league["player_box_scores"] += [
                    _maybe_corrupt_row(
                        rng, key_fields | rates | player_fields | load_metadata
                    )
                ] * rng.choice([1, 1, 1, 2])


def _to_headers_and_rows(rng, columns, rows):
    """Return shuffled headers, including one extra and one duplicate, and rows with some edge-case cells."""
    names = rng.sample(list(columns), len(columns))
    headers = [*map(schemas.header_of, names), "EXTRA", schemas.header_of(names[0])]

    def fuzz_cell(value):
        if rng.random() < 0.01:
            return rng.choice(
                EDGE_CASE_CELLS[:8] if isinstance(value, str) else EDGE_CASE_CELLS
            )
        as_text = (
            isinstance(value, float)
            and not math.isfinite(value)
            or value is not None
            and rng.random() < 0.2
        )
        return str(value) if as_text else value

    return headers, [
        [*(fuzz_cell(row.get(name)) for name in names), "", 0]
        for row in rows + rows[:1]
    ]


def _generate_season_payloads(rng, league):
    payloads = [
        ("team_totals", "2022-23", "Pre All-Star", body) for body in MALFORMED_BODIES
    ]
    for table in (schemas.GAME_LOGS, schemas.PLAYER_TOTALS, schemas.TEAM_TOTALS):
        for season in [*list(SEASONS)[1:], "2022-23"]:
            rows = [row for row in league[table.name] if row["season"] == season]
            headers, row_set = _to_headers_and_rows(
                rng, [name for name in table.delivered if name != "season"], rows
            )
            body = make_response_body(
                ([*headers, None], [*row_set, [], row_set[0][:2]])
            )
            payloads += [
                (table.name, season, segment, body)
                for segment in ("Pre All-Star", rng.choice([None, "Post"]))
            ]
    payloads.append(
        (
            "standings",
            "2022-23",
            None,
            make_response_body((["TEAM_ID", ""], [[1, None]])),
        )
    )
    return [
        (
            payload_id,
            endpoint,
            season,
            segment,
            FETCH_START_TIME + timedelta(hours=rng.randrange(4)),
            body,
        )
        for payload_id, (endpoint, season, segment, body) in enumerate(
            rng.sample(payloads, len(payloads))
        )
    ]


def _generate_box_payloads(rng, league):
    payloads = [(str(rng.randrange(1, 90)), body) for body in MALFORMED_BODIES]
    for game_id in 2 * sorted(
        {row["game_id"].zfill(10) for row in league["team_box_scores"]}
    ):
        result_sets = []
        for table in (schemas.PLAYER_BOX_SCORES, schemas.TEAM_BOX_SCORES):
            rows = [
                row for row in league[table.name] if row["game_id"].zfill(10) == game_id
            ]
            result_sets.append(
                _to_headers_and_rows(
                    rng, table.delivered, rows if rng.random() > 0.15 else []
                )
            )
        payloads.append(
            (
                rng.choice([game_id, game_id.lstrip("0")]),
                make_response_body(*result_sets),
            )
        )
    return [
        (
            payload_id,
            game_id,
            FETCH_START_TIME + timedelta(minutes=40 * rng.randrange(6)),
            body,
        )
        for payload_id, (game_id, body) in enumerate(
            rng.sample(payloads, len(payloads))
        )
    ]


def _generate_csv_files(rng, league):
    files = [
        ("game_logs", None),
        ("game_logs", ""),
        ("team_totals", "TEAM_ID,LONELY"),
        ("notes", "A,B\n1\n"),
    ]
    for table in 2 * schemas.RATING_INPUTS:
        rows = [
            row
            for row in league[table.name]
            if "\n" not in (row.get("player_name") or "")
        ]
        headers, row_set = _to_headers_and_rows(
            rng, table.delivered, rng.sample(rows, len(rows) * 9 // 10)
        )
        buffer = io.StringIO()
        line_ending = rng.choice(["\n", "\r\n"])
        lines = [
            ["", *headers],
            *([index, *row] for index, row in enumerate(row_set)),
            ["", *headers],
            [],
            [1, 2],
        ]
        csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerows(lines)
        files.append(
            (
                table.name,
                buffer.getvalue()
                + " "
                + line_ending
                + "," * len(headers)
                + '"never closed',
            )
        )
    return [(file_id, kind, text) for file_id, (kind, text) in zip(count(-3, 4), files)]


def _generate_roster_pages(rng):
    def escape_random_chars(name):
        return "".join(
            rng.choice([char] * 6 + [f"&#{ord(char)};", f"&#x{ord(char):x};"])
            for char in name
        )

    def build_roster_table():
        names = [
            escape_random_chars(name)
            for name in rng.sample(NAMES, 4)
            if name is not None
        ]
        cells = [
            *names,
            "Reserves",
            "&nbsp;",
            "Fay&nbsp; <b>Ng</b><br>",
            "Tom &amp; &quot;Jo&quot;",
            "Team Totals",
        ]
        tagged_cells = zip(cells, 5 * ["td", "TH"])
        rows = "".join(
            f'<TR class="r"><{tag}>{cell}</{tag}><td>9</td></TR>'
            for cell, tag in tagged_cells
        )
        return (
            f"<TABLE><thead><tr><th>Starters</th></tr></thead><tr></tr>{rows}</TABLE>"
        )

    def build_page():
        hidden_markup = "<!-- <table><li>Did not play <a>Hidden</a></li> --><SCRIPT>'<table>'</SCRIPT>"
        injured_name = escape_random_chars(rng.choice(NAMES[:14]))
        note = f"<li>Did not play: <a href='/x'>{injured_name}</a><abbr>i</abbr><A> </A><a>Reserves</a></li>"
        notes = f"<li>did not play <a>Lower</a></li>{rng.choice([note, note, ''])}<li>Did not play <a>Later</a></li>"
        return f"<link>{hidden_markup}<table><tr><td>Score</td></tr></table>{build_roster_table()}{build_roster_table()}{notes}{build_roster_table()}"

    pages = [
        (year, build_page())
        for year in (1995, 1996, 1999, 2000, 2021, 2022, 2023, 2023, 2024)
    ]
    pages += [
        pages[6],
        pages[6],
        (2022, pages[6][1]),
        pages[2],
        (2023, None),
        (2023, None),
        (1999, None),
    ]
    pages += [(2021, ""), (2022, "<table></table><table></table><!-- <table>")]
    return [
        (page_id, year, html)
        for page_id, (year, html) in enumerate(rng.sample(pages, len(pages)))
    ]
