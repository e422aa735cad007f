"""Helpers for the ``*_sql`` modules.

Each module defines DuckDB reference queries over the input tables for the corresponding job module.
The jobs never run these queries; the tests use them to compute expected results.
"""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

PADDED_ID = "repeat('0', 10 - length(game_id)) || game_id"
SEASON_YEAR = "CASE WHEN regexp_matches(season, '^[0-9]{4}') THEN CAST(season[:4] AS INTEGER) + 1 END"
VALID_DATE = "CASE WHEN regexp_matches(game_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(game_date[:10] AS DATE) END"


def with_ctes(query: str, **tables: str) -> str:
    """Wrap ``query`` in a WITH clause that defines each of ``tables`` as a materialized CTE."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED ({subquery})" for name, subquery in tables.items()
    )
    return f"WITH {ctes}\nSELECT * FROM ({query})"


def override_inputs(query: str, **overrides: str) -> str:
    """Replace input tables in ``query`` with subqueries. The subqueries still read the original tables."""
    inner_query = with_ctes(query, **{name: f"FROM new_{name}" for name in overrides})
    return with_ctes(
        inner_query, **{f"new_{name}": subquery for name, subquery in overrides.items()}
    )


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def cast_text(expr: str, sql_type: str) -> str:
    """Build SQL that casts a string to double or bigint, or to null if invalid. Other types pass through."""
    double_expr = finite_or_null(
        f"CASE WHEN regexp_full_match(trim({expr}), '{NUMBER_PATTERN}') THEN try_cast({expr} AS DOUBLE) END"
    )
    bigint_expr = (
        f"CASE WHEN ({double_expr}) % 1 = 0 THEN try_cast({expr} AS BIGINT) END"
    )
    return {"double": double_expr, "bigint": bigint_expr}.get(sql_type, expr)


def format_each(template: str, names) -> str:
    """Substitute each name for ``#`` in ``template`` and join the results with commas."""
    return ", ".join(template.replace("#", name) for name in names)
