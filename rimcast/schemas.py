"""Schema definitions for the tables that jobs read."""

from dataclasses import dataclass

PLAYER_SEASON = ["player_id", "season"]
TEAM_SEASON = ["team_id", "season"]

PLAYER_COUNTS = (
    "fgm",
    "fga",
    "fg3m",
    "ftm",
    "fta",
    "oreb",
    "reb",
    "ast",
    "stl",
    "blk",
    "tov",
    "pf",
    "pts",
)
TEAM_COUNTS = (
    "fgm",
    "fga",
    "fg3m",
    "ftm",
    "fta",
    "oreb",
    "reb",
    "ast",
    "tov",
    "pf",
    "pts",
)
PLAYER_RATES = ("poss", "pace", "ts_pct", "usg_pct", "pie")
TEAM_RATES = ("pace", "oreb_pct")

# Columns populated at load time, which never come from a response or an input file.
_METADATA_COLUMNS = ("row_ord", "loaded_at")

# Headers in responses and CSV files that are not simply the column name in upper case.
_IRREGULAR_HEADERS = {"mins": "MIN", "selected": "AS", "predicted": "PRED_AS"}

# Column-to-header mapping for the selections CSV.
LABEL_HEADERS = {"player_name": "Player", "season_year": "Years"}


def header_of(column: str) -> str:
    """Return the header used for ``column`` in responses and CSV files."""
    return _IRREGULAR_HEADERS.get(column, column.upper())


def to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True)
class Table:
    """A table schema: column names and SQL types, non-nullable columns and the unique key."""

    name: str
    columns: dict[str, str]
    required: tuple[str, ...]
    key: tuple[str, ...] = ()

    @property
    def delivered(self) -> dict[str, str]:
        """The columns provided by the source, excluding load metadata."""
        return {
            name: sql_type
            for name, sql_type in self.columns.items()
            if name not in _METADATA_COLUMNS
        }


GAME_LOGS = Table(
    "game_logs",
    {
        "row_ord": "bigint",
        "game_id": "string",
        "team_id": "bigint",
        "game_date": "string",
        "season": "string",
        "wl": "string",
        "pts": "bigint",
    },
    required=("row_ord", "game_id", "team_id", "season"),
    key=("row_ord",),
)

PLAYER_BOX_SCORES = Table(
    "player_box_scores",
    {
        "game_id": "string",
        "team_id": "bigint",
        "player_id": "bigint",
        **dict.fromkeys(PLAYER_RATES, "double"),
        "note": "string",
        "loaded_at": "timestamp_ntz",
    },
    required=("game_id", "team_id", "player_id", "loaded_at"),
)

TEAM_BOX_SCORES = Table(
    "team_box_scores",
    {
        "game_id": "string",
        "team_id": "bigint",
        **dict.fromkeys(TEAM_RATES, "double"),
        "loaded_at": "timestamp_ntz",
    },
    required=("game_id", "team_id", "loaded_at"),
)

PLAYER_TOTALS = Table(
    "player_totals",
    {
        "player_id": "bigint",
        "season": "string",
        "player_name": "string",
        "team_id": "bigint",
        "team_abbreviation": "string",
        "gp": "bigint",
        "mins": "double",
        **dict.fromkeys(PLAYER_COUNTS, "bigint"),
    },
    required=("player_id", "season", "team_id"),
    key=("player_id", "season"),
)

TEAM_TOTALS = Table(
    "team_totals",
    {
        "team_id": "bigint",
        "season": "string",
        "gp": "bigint",
        "mins": "double",
        **dict.fromkeys(TEAM_COUNTS, "bigint"),
    },
    required=("team_id", "season"),
    key=("team_id", "season"),
)

SEASON_PAYLOADS = Table(
    "season_payloads",
    {
        "payload_id": "bigint",
        "endpoint": "string",
        "season": "string",
        "season_segment": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    required=("payload_id", "endpoint", "season", "fetched_at"),
    key=("payload_id",),
)

BOX_PAYLOADS = Table(
    "box_payloads",
    {
        "payload_id": "bigint",
        "game_id": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    required=("payload_id", "game_id", "fetched_at"),
    key=("payload_id",),
)

CSV_FILES = Table(
    "csv_files",
    {"file_id": "bigint", "kind": "string", "file_text": "string"},
    required=("file_id", "kind"),
    key=("file_id",),
)

ROSTER_PAGES = Table(
    "roster_pages",
    {"page_id": "bigint", "season_year": "int", "html": "string"},
    required=("page_id", "season_year"),
    key=("page_id",),
)

SELECTIONS = Table(
    "selections",
    {"player_name": "string", "season_year": "int"},
    required=("player_name", "season_year"),
)

COHORT_PICKS = Table(
    "cohort_picks",
    {"player_id": "bigint", "cohort": "string"},
    required=("player_id", "cohort"),
)

NAME_ALIASES = Table(
    "name_aliases",
    {"first_word": "string", "full_name": "string"},
    required=("first_word", "full_name"),
    key=("first_word",),
)

CLEANED_GAME_LOGS = Table(
    "cleaned_game_logs",
    {
        "game_id": "string",
        "team_id": "bigint",
        "game_date": "date",
        "season": "string",
        "row_ord": "bigint",
    },
    required=("game_id", "team_id", "season", "row_ord"),
)

FEATURE_COLUMNS = {
    "season": "string",
    "player_id": "bigint",
    "player_name": "string",
    "team_id": "bigint",
    "team_abbreviation": "string",
    "gp": "bigint",
    "mins": "double",
    **dict.fromkeys(("pts", "reb", "ast", "stl", "blk", "tov", "fg3m"), "bigint"),
    **dict.fromkeys(("ts_pct", "usg_pct", "pie", "per", "ws"), "double"),
}

DEFENSE_COLUMNS = {
    **dict.fromkeys(("oreb", "dreb", "pf"), "bigint"),
    **dict.fromkeys(("dreb_per100", "stl_per100", "blk_per100", "pf_per100"), "double"),
    "team_games": "bigint",
    "pts_allowed": "double",
    "def_rating": "double",
}

RATING_COLUMNS = {
    "player_id": "bigint",
    "season": "string",
    "per": "double",
    "ws": "double",
}

RATING_INPUTS = (
    GAME_LOGS,
    PLAYER_TOTALS,
    TEAM_TOTALS,
    PLAYER_BOX_SCORES,
    TEAM_BOX_SCORES,
)
RAW_DOCUMENT_TABLES = (SEASON_PAYLOADS, BOX_PAYLOADS, CSV_FILES, ROSTER_PAGES)
INPUT_TABLES = (
    *RATING_INPUTS,
    *RAW_DOCUMENT_TABLES,
    SELECTIONS,
    COHORT_PICKS,
    NAME_ALIASES,
)
