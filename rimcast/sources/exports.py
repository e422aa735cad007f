"""Read and write CSV with headers. Output is one file per task and round-trips losslessly."""

import csv
from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.functions.delimited import split_fields
from rimcast.functions.numbers import finite_or_null_columns, safe_cast_sql
from rimcast.operators.numbering import SortOrder, with_row_number
from rimcast.operators.relational import with_column_evaluated_once
from rimcast.runtime import broadcast_summary
from rimcast.schemas import header_of
from rimcast.sources import folders
from rimcast.sources.csv_records import CsvFiles
from rimcast.sources.tables import require_columns

ROW_INDEX = "row_index"

MAX_BROADCAST_FILES = 100_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Overwrite ``path`` with ``rows``, using the source feed's headers unless overridden by ``headers``.

    Null and non-finite values become empty fields. Sort order is preserved across part files. The previous
    output stays in place until the write completes, and is then moved to ``_replaced``.
    """
    double_columns = [name for name, sql_type in rows.dtypes if sql_type == "double"]
    header_names = [(headers or {}).get(name, header_of(name)) for name in rows.columns]
    output_df = rows.withColumns(finite_or_null_columns(double_columns)).toDF(
        *header_names
    )
    with folders.drafting(rows.sparkSession, path) as staging_path:
        output_df.write.csv(staging_path, emptyValue="", **_CSV_OPTIONS)


def write_indexed_csv(
    rows: DataFrame, path: str, order: SortOrder, columns: list[str]
) -> None:
    """Write ``columns`` as CSV, preceded by an unnamed, zero-based row index column."""
    indexed_df = with_row_number(rows, order, ROW_INDEX, start=0)
    write_csv(indexed_df.select(ROW_INDEX, *columns), path, {ROW_INDEX: ""})


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    headers: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Read ``columns`` from a CSV file or directory, resolving them by name against each file's header.

    Values are read as strings first, so ids keep their leading zeros and ``1.0`` parses as an integer. A missing
    column raises an error, or is null if it is ``optional``. Empty and missing fields are null; blank lines
    and repeated headers are skipped. Large files are read in parallel, even with multiline fields.

    Extra fields beyond the header are ignored by default. They usually mean an unquoted comma has shifted the
    columns, so with ``strict`` such a record fails the query that reads it.
    """
    header_names = (
        {name: header_of(name) for name in columns}
        | {ROW_INDEX: ""}
        | dict(headers or {})
    )
    folders.recover_interrupted_swap(spark, path)
    files, layouts = CsvFiles.at(spark, path), []
    for file, header in (files.headers or {path: ""}).items():
        file_headers = next(csv.reader([header]))
        require_columns(
            file,
            (header_names[name] for name in columns if name not in optional),
            file_headers,
        )
        positions = [
            (
                file_headers.index(header_names[name])
                if header_names[name] in file_headers
                else -1
            )
            for name in columns
        ]
        layouts.append(
            {
                "file": file,
                "header": header,
                "positions": positions,
                "width": len(file_headers),
            }
        )
    layouts_df = broadcast_summary(
        spark.createDataFrame(pa.Table.from_pylist(layouts)), MAX_BROADCAST_FILES
    )
    records_df = with_column_evaluated_once(
        files.records.join(layouts_df, "file").filter("text != header"),
        "cells",
        split_fields("text"),
    )
    if strict:
        error_message = F.format_string(
            "%s has a record with more fields than its header: %.200s", "file", "text"
        )
        records_df = records_df.filter(
            F.assert_true(F.size("cells") <= F.col("width"), error_message).isNull()
        )
    field_exprs = (
        f"nullif(get(cells, int(positions[{index}])), '') AS {name}"
        for index, name in enumerate(columns)
    )
    raw_df = records_df.selectExpr(*field_exprs)
    return raw_df.selectExpr(
        *(
            f"{safe_cast_sql(sql_type, name)} AS {name}"
            for name, sql_type in columns.items()
        )
    )
