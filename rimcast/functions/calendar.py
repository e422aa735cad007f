"""Column expressions for season labels, game ids and game dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rimcast.settings import GameWindow

GAME_ID_LENGTH = 10


def pad_game_id(column: str = "game_id") -> Column:
    """Left-pad a game id with zeros. Longer ids are not truncated."""
    return F.expr(
        f"IF(length(`{column}`) < {GAME_ID_LENGTH}, lpad(`{column}`, {GAME_ID_LENGTH}, '0'), `{column}`)"
    )


def season_label(end_year: Column) -> Column:
    """Format a season's end year as a label, e.g. 2000 becomes ``1999-00``."""
    return F.format_string("%d-%02d", end_year - 1, F.pmod(end_year, 100))


def season_end_year(column: str = "season") -> Column:
    """Return a season's end year, or null if its label does not start with four digits."""
    return F.expr(
        f"IF(`{column}` RLIKE '^[0-9]{{4}}', CAST(left(`{column}`, 4) AS INT) + 1, NULL)"
    )


def parse_leading_date(column: str = "game_date") -> Column:
    """Parse a string's leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid."""
    has_date_prefix = f"`{column}` RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'"
    return F.expr(
        f"IF({has_date_prefix}, try_cast(left(`{column}`, 10) AS DATE), NULL)"
    )


def is_in_date_window(window: GameWindow, column: str = "game_date") -> Column:
    """Check whether a date string starts with a year and month in the window. The day is not validated."""
    years = "|".join(
        str(year) for year in range(window.first_year, window.last_year + 1)
    )
    months = "|".join(f"{month:02d}" for month in window.months)
    return F.coalesce(
        F.col(column).rlike(f"(?s)^(?:{years})-(?:{months})-."), F.lit(False)
    )
