"""Parse rows of string cells into typed columns by header name. Used for both responses and CSV files."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.functions.numbers import safe_cast_sql
from rimcast.operators.relational import with_derived_columns
from rimcast.schemas import Table, header_of


@dataclass(frozen=True)
class CellReader:
    """Parses rows of several tables in one pass, using ``kind_column`` to select each row's schema.

    The ``known`` columns come from document metadata and are not parsed from the cells.
    """

    kind_column: str
    tables: Mapping[str, Table]
    known: Collection[str] = ()

    @cached_property
    def columns(self) -> dict[str, str]:
        """The union of the columns to parse across all tables. Columns missing from a row's table are null."""
        all_columns = {
            name: sql_type
            for table in self.tables.values()
            for name, sql_type in table.delivered.items()
        }
        return {
            name: sql_type
            for name, sql_type in all_columns.items()
            if name not in self.known
        }

    def positions(self) -> Column:
        """Return each column's first index in ``headers``, or -1 if absent. Evaluate per document, not per row."""

        def build_positions_sql(table: Table) -> str:
            position_exprs = (
                (
                    f"int(array_position(headers, '{header_of(name)}')) - 1"
                    if name in table.delivered
                    else "-1"
                )
                for name in self.columns
            )
            return f"array({', '.join(position_exprs)})"

        return self._by_kind(
            {kind: build_positions_sql(table) for kind, table in self.tables.items()}
        )

    def read(self, df: DataFrame, empty_is_null: bool = False) -> DataFrame:
        """Add typed columns parsed from ``positions`` and ``cells``. Values that cannot be cast become null."""
        cell_expr = (
            "nullif(get(cells, place), '')" if empty_is_null else "get(cells, place)"
        )
        position_exprs = {
            name: f"positions[{index}]" for index, name in enumerate(self.columns)
        }
        array_exprs, column_exprs = {}, {}
        # Cast one array per type: with a cast per column, the generated code is too large for the JVM to compile.
        for sql_type in dict.fromkeys(self.columns.values()):
            names = [name for name in self.columns if self.columns[name] == sql_type]
            raw_expr = f"transform(array({', '.join(position_exprs[name] for name in names)}), place -> {cell_expr})"
            array_exprs[f"{sql_type}_cells"] = (
                f"transform({raw_expr}, text -> {safe_cast_sql(sql_type, 'text')})"
            )
            column_exprs |= {
                name: f"{sql_type}_cells[{index}]" for index, name in enumerate(names)
            }
        return with_derived_columns(df, array_exprs | column_exprs).drop(*array_exprs)

    def lacks_key(self) -> Column:
        """Return a predicate that is true when a parsed row has a null in a required column."""
        return self._by_kind(
            {
                kind: " OR ".join(
                    f"{name} IS NULL" for name in table.required if name in self.columns
                )
                for kind, table in self.tables.items()
            }
        )

    def _by_kind(self, exprs_by_kind: Mapping[str, str]) -> Column:
        branches = " ".join(
            f"WHEN '{kind}' THEN {expr}" for kind, expr in exprs_by_kind.items()
        )
        return F.expr(f"CASE {self.kind_column} {branches} END")


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, dropping the rejection columns."""
    return df.filter("reason IS NULL").drop("reason", "rejected_text")


def filter_rejected(df: DataFrame) -> DataFrame:
    return df.filter("reason IS NOT NULL")
