import csv
import html
import io
import math
import random
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from rimcast.functions import calendar, markup, names, numbers
from rimcast.functions.delimited import split_fields
from rimcast.functions.romanize import fuzzy_match_key, romanize_name
from rimcast.settings import GameWindow, LabelYears, SeasonRange
from tests.support import make_df


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``value`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, sql_type="string"):
        df = make_df(spark, {"place": "int", "value": sql_type}, list(enumerate(cases)))
        results = [
            result for _, result in sorted(df.select("place", expression).collect())
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_game_ids_are_padded_but_never_truncated_or_trimmed(check):
    cases = {
        "29600001": "0029600001",
        "12345678901": "12345678901",
        " 7": "00000000 7",
        "": "0" * 10,
        None: None,
    }
    check(calendar.pad_game_id("value"), cases)


def test_season_labels_and_end_years(check):
    check(
        calendar.season_label(F.col("value")),
        {1997: "1996-97", 2000: "1999-00", 2010: "2009-10"},
        "int",
    )
    check(
        calendar.season_end_year("value"),
        {"1999-00": 2000, "2022": 2023, "199-00": None, "-199": None, "": None},
    )


def test_default_ranges():
    labels = SeasonRange().labels
    assert (len(labels), labels[0], labels[3], labels[-1]) == (
        27,
        "1996-97",
        "1999-00",
        "2022-23",
    )
    assert LabelYears(1997, 2001).years == [1997, 1998, 2000, 2001]


def test_date_window_filters_by_calendar_year_and_month(check):
    included = [
        "1996-01-15",
        "1996-10-01",
        "2000-02-29",
        "2022-12-31",
        "2001-11-00",
        "2001-11-x",
    ]
    excluded = [
        "1995-12-31",
        "1997-03-01",
        "1997-09-30",
        "2023-01-01",
        "2001-11-",
        "11/05/2001",
        " 2001-11-05",
        None,
    ]
    check(
        calendar.is_in_date_window(GameWindow(), "value"),
        dict.fromkeys(included, True) | dict.fromkeys(excluded, False),
    )
    check(
        calendar.is_in_date_window(GameWindow(2023, 2024, (3,)), "value"),
        {"2024-03-01": True, "2022-12-31": False},
    )


def test_only_full_valid_dates_are_parsed(check):
    invalid = dict.fromkeys(
        ["2001-02-29", "2001-11-00", "2001-1-5", "2001", "11/05/2001", "", None]
    )
    check(
        calendar.parse_leading_date("value"),
        {"2000-02-29T19:30:00": date(2000, 2, 29)} | invalid,
    )


def test_non_finite_values_become_null(check):
    check(
        numbers.finite_or_null("value"),
        {-1.5: -1.5, 0.0: 0.0, math.nan: None, math.inf: None, -math.inf: None},
        "double",
    )


def test_safe_cast_to_double(check):
    invalid = dict.fromkeys(
        ["n/a", "NaN", "Infinity", "1e999", "12d", "0x1p3", "1,5", ".", "", None]
    )
    valid = {"1.5": 1.5, "-.5": -0.5, "+2.": 2.0, " 1E-3 ": 0.001}
    check(F.expr(numbers.safe_cast_sql("double", "value")), valid | invalid)


def test_safe_cast_to_bigint_preserves_precision(check):
    valid = {
        "12": 12,
        "12.0": 12,
        "1.2e1": 12,
        "+012": 12,
        "-0.0": 0,
        "3.000000001E9": 3_000_000_001,
    }
    large = {
        "9007199254740993": 2**53 + 1,
        "9007199254740993.0": 2**53 + 1,
        str(-(2**63)): -(2**63),
    }
    invalid = dict.fromkeys(
        [
            "12.5",
            "1e-30",
            "9007199254740993.5",
            str(2**63),
            "1e999",
            "NaN",
            "7d",
            "",
            None,
        ]
    )
    check(F.expr(numbers.safe_cast_sql("bigint", "value")), valid | large | invalid)


def test_accents_are_folded_in_latin_letters_only(check):
    changed = {
        "Ivo Perčić": "Ivo Percic",
        "Perčić": "Percic",
        "Łøß Þæđı": "Loss Thaedi",
        "Ǽǿệ̃": "AEoe",
    }
    unchanged = ["Al O'Day Jr.", "  x ", "Йован", "й", "Γιώργος", "a ́", "", None]
    check(
        names.fold_accents(F.col("value")), changed | {name: name for name in unchanged}
    )


def test_accent_folding_matches_for_composed_and_decomposed_latin_letters(spark):
    letters = [
        letter
        for letter in map(chr, range(0x80, 0x20000))
        if unicodedata.name(letter, "").startswith("LATIN")
    ]
    forms = [(letter, unicodedata.normalize("NFD", letter)) for letter in letters]
    df = make_df(spark, {"composed": "string", "decomposed": "string"}, forms)
    assert df.filter(
        names.fold_accents(F.col("composed")) != names.fold_accents(F.col("decomposed"))
    ).isEmpty()


def test_non_latin_names_are_romanized_to_ascii(check):
    cases = {
        "Жорик Щукин": "Zhorik Shchukin",
        "Ђорђе Ильин": "Djordje Ilin",
        "Νίκος Θάνου": "Nikos Thanou",
        "ЖОРИК ЩУКИН-Цой, Ж.": "ZHORIK SHCHUKIN-Tsoi, Zh.",
        "Андреи\u0306 Perc\u030cic": "Andrei Percic",
        "किरण": "[u+915][u+93f][u+930][u+923]",
        "करुण": "[u+915][u+930][u+941][u+923]",
        "😀 Jo": "[u+1f600] Jo",
        "Łukasz O’Perčić": "Lukasz O'Percic",
        "中": "[u+4e2d]",
        "Bo Lund": "Bo Lund",
        None: None,
    }
    check(romanize_name(F.col("value")), cases)


def test_any_character_is_romanized_to_ascii(spark):
    characters = [
        chr(code) for code in range(1, 0x20000) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        ("".join(characters[start : start + 500]),)
        for start in range(0, len(characters), 500)
    ]
    romanized = (
        make_df(spark, {"value": "string"}, texts)
        .select(romanize_name(F.col("value")))
        .collect()
    )
    assert all(text.isascii() for (text,) in romanized)


def test_fuzzy_match_key_normalizes_romanization_variants(check):
    variants = dict.fromkeys(
        ["Hodan Brekiwick", "Khodan Brekivitsk", " HODAN  BREKI-WICK"], "hodanbrekivick"
    )
    check(fuzzy_match_key(F.col("value")), variants | {"Godan": "godan"})


def test_fields_round_trip_through_a_csv_writer(check):
    rng, cases = random.Random(1), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a", \\é', k=rng.randrange(4)))
            for _ in range(rng.randrange(2, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerow(fields)
        cases[buffer.getvalue()] = fields
    check(split_fields("value"), cases)


def test_split_fields_handles_quoting_edge_cases(check):
    check(
        split_fields("value"),
        {
            'a,"b': None,
            '"a""': None,
            "6'1\",b": ["6'1\"", "b"],
            '"a"b,': ["ab", ""],
            "": [""],
        },
    )


def test_split_fields_handles_very_long_lines(check):
    check(
        split_fields("value"),
        {
            '"'
            + 'x""' * 100_000
            + '"'
            + ',"y"' * 50_000: ['x"' * 100_000, *["y"] * 50_000]
        },
    )


def test_strip_comments_and_scripts_ignores_nested_delimiters(check):
    cases = {
        "a<!-- <script> -->b</script>c": "ab</script>c",
        "a<SCRIPT src='x'><!-- </script >b-->c": "ab-->c",
        "a<scripted>b<!-- never closed": "a<scripted>b",
    }
    check(markup.strip_comments_and_scripts(F.col("value")), cases)


def test_extract_elements_matches_full_tag_name(check):
    page = "<abbr>x</abbr><A title='1>0'>y<b>z</b></A>!<a>open<a>last"
    check(
        markup.extract_elements(F.col("value"), "a"),
        {page: ["<A title='1>0'>y<b>z</b>", "<a>open", "<a>last"]},
    )


def test_entity_decoding_matches_html_unescape(check):
    named = [f"x&{name}x" for name in html.entities.html5 if name.endswith(";")]
    numeric = [
        f"x&#{code};x"
        for code in (0, 65, 146, 154, 0xD800, 0x1F600, 0x110000, "00065", "X41", "xe9")
    ]
    malformed = [
        "a &amp b",
        "&#65b",
        "a & b",
        "&#;",
        "&#x;",
        "&unknown;",
        "&",
        "&&amp;",
    ]
    cases = {
        text: " ".join(html.unescape(text).split())
        for text in named + numeric + malformed
    }
    check(markup.extract_plain_text(F.col("value")), cases)


def test_extract_plain_text(check):
    cases = {
        "<a title='a>b'> Don&ccaron;i&#263;&nbsp;\n<br>Jr.</a>": "Dončić Jr.",
        "&amp;lt;b&#x3E; &lt;i&gt; 1 < 2": "&lt;b> <i> 1 < 2",
        None: None,
    }
    check(markup.extract_plain_text(F.col("value")), cases)
