"""Safe numeric parsing and cleaning: any value that is not a finite number becomes null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Stricter than a plain cast, which also accepts "12d", "1f" and "0x1p3".
_NUMBER_PATTERN = rf"r'^\s*+{DECIMAL_NUMBER}\s*+\z'"

# Fast path for common formats that need no further validation.
_PLAIN_INTEGER_PATTERN = r"r'^-?[0-9]++(?:\.0*+)?\z'"
_PLAIN_DECIMAL_PATTERN = r"r'^-?[0-9]{1,18}+(?:\.[0-9]*+)?\z'"

_UNIFORM_RESOLUTION = 1 << 53


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    return F.expr(f"IF(abs(`{column}`) < double('inf'), `{column}`, NULL)")


def finite_or_null_columns(columns: Iterable[str]) -> dict[str, Column]:
    """Map each column name to its ``finite_or_null`` expression, for use with ``withColumns``."""
    return {column: finite_or_null(column) for column in columns}


def safe_cast_sql(sql_type: str, expr: str) -> str:
    """Build SQL that casts the string expression ``expr`` to ``string``, ``double``, ``bigint`` or ``int``.

    Integer casts lose no precision. They accept ``12.0`` and ``1.2e1``, and return null for ``12.5``.
    """
    as_double = f"try_cast({expr} AS DOUBLE)"
    as_decimal = f"try_cast({expr} AS DECIMAL(38, 19))"
    if sql_type == "string":
        return expr
    if sql_type == "double":
        return f"""CASE
            WHEN {expr} RLIKE {_PLAIN_DECIMAL_PATTERN} THEN {as_double}
            WHEN {expr} RLIKE {_NUMBER_PATTERN} AND abs({as_double}) < double('inf') THEN {as_double}
        END"""
    return f"""CASE
        WHEN {expr} RLIKE {_PLAIN_INTEGER_PATTERN} THEN try_cast(substring_index({expr}, '.', 1) AS {sql_type})
        WHEN {expr} RLIKE {_NUMBER_PATTERN} AND {as_double} % 1 = 0 AND {as_decimal} % 1 = 0 THEN try_cast({as_decimal} AS {sql_type})
    END"""


def hash_uniform(seed: int, *columns: str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1), derived from the seed and column values."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(_UNIFORM_RESOLUTION))
        / _UNIFORM_RESOLUTION
    )
