"""Input tables: one Parquet file or folder per table, named ``<table>.parquet``, in a data folder."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.operators.relational import union_by_name
from rimcast.schemas import Table, to_ddl
from rimcast.sources import folders
from rimcast.sources.manifest import COMMIT_COLUMN, Manifest


class InvalidInputError(ValueError):
    """An input table violates a constraint that the jobs rely on."""


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read a table from ``data_dir``, selecting ``columns`` or, by default, all declared columns."""
    schema = {name: table.columns[name] for name in columns or table.columns}
    return read_parquet(spark, table_path(data_dir, table), schema)


def read_parquet(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read exactly the declared columns. Raises on a missing column, which Spark would silently read as null."""
    if layout := folders.read_parquet_layout(spark, path):
        require_columns(
            path.removesuffix(".parquet"),
            columns,
            {*layout.in_files, *layout.in_folders},
        )
        if (
            layout.in_folders[1:] == (COMMIT_COLUMN,)
            and (manifest := Manifest.of(spark, path)).number
        ):
            partition_column = layout.in_folders[0]
            return manifest.read(
                columns | {partition_column: "string"}, partition_column
            ).selectExpr(*columns)
    return spark.read.schema(to_ddl(columns)).parquet(path).selectExpr(*columns)


def require_columns(
    source: str, required: Iterable[str], available: Collection[str]
) -> None:
    if missing := [name for name in required if name not in available]:
        raise InvalidInputError(f"{source} lacks the columns {', '.join(missing)}")


def find_null_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return one ``problem`` per row with a null required column. Parquet statistics let Spark skip files without nulls."""
    null_key_rows = df.filter(" OR ".join(f"{name} IS NULL" for name in table.required))
    return null_key_rows.select(
        F.lit(f"{table.name} has nulls in {', '.join(table.required)}").alias("problem")
    )


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return one ``problem`` per duplicated value of the table's key."""
    duplicate_keys = df.groupBy(*table.key).count().filter("count > 1")
    return duplicate_keys.select(
        F.lit(f"{table.name} repeats {', '.join(table.key)}").alias("problem")
    )


def raise_on_violations(violation_dfs: Iterable[DataFrame]) -> None:
    """Run all checks in a single action and, if any fail, raise with a count per violation type."""
    violation_counts = union_by_name(violation_dfs).groupBy("problem").count().collect()
    if violation_counts:
        raise InvalidInputError(
            "; ".join(
                f"{problem} ({count} found)"
                for problem, count in sorted(violation_counts)
            )
        )
