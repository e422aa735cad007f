"""CSV import and export jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast import schemas
from rimcast.operators.games import with_padded_ids
from rimcast.operators.numbering import with_row_number
from rimcast.operators.relational import last_per_key, union_by_name
from rimcast.plans.ingest import SEASON_ROW_COLUMNS
from rimcast.plans.league import League
from rimcast.plans.ratings import ranked_ratings
from rimcast.runtime import materialize, resolve_output_dir, run_concurrently
from rimcast.settings import DEFAULTS, Settings
from rimcast.sources import deliveries, exports, folders
from rimcast.sources.cells import filter_accepted, filter_rejected
from rimcast.sources.stored import StoredTable
from rimcast.sources.tables import read_table, table_path

DELIVERY_ORDER_COLUMNS = ["file_id", "line_no"]

_REJECT_COLUMNS = (*DELIVERY_ORDER_COLUMNS, "kind", "reason", "line_text")
_REJECTS_PATH = "rejects/csv_lines.parquet"


def csv_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the source CSV files by header name into one typed table per kind, and return their union.

    Tables are written under ``imported``, and rejected lines under ``imported/rejects``.
    """
    folder = f"{resolve_output_dir(spark, output_dir)}/imported"
    typed_df = with_padded_ids(deliveries.typed_rows(_read_csv_lines(spark, data_dir)))
    pruned_df = typed_df.withColumn(
        "line_text", F.expr("IF(reason IS NULL, NULL, line_text)")
    )
    parsed_df = materialize(
        pruned_df.selectExpr(*_REJECT_COLUMNS, *deliveries.READER.columns)
    )

    def write_table(table: schemas.Table) -> DataFrame:
        stored_df = StoredTable.write(
            _select_accepted_rows(parsed_df, table, DELIVERY_ORDER_COLUMNS),
            table_path(folder, table),
        )
        return stored_df.withColumn("kind", F.lit(table.name))

    write_tasks = [partial(write_table, table) for table in schemas.RATING_INPUTS]
    write_rejects = partial(
        StoredTable.write,
        filter_rejected(parsed_df).select(*_REJECT_COLUMNS),
        f"{folder}/{_REJECTS_PATH}",
    )
    *table_dfs, _ = run_concurrently([*write_tasks, write_rejects])
    return union_by_name(table_dfs).selectExpr(
        *DELIVERY_ORDER_COLUMNS,
        "kind",
        *SEASON_ROW_COLUMNS,
        *schemas.PLAYER_RATES,
        "oreb_pct",
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source CSV lines that cannot be imported, with the rejection reason and raw text."""
    return filter_rejected(
        deliveries.typed_rows(_read_csv_lines(spark, data_dir))
    ).select(*_REJECT_COLUMNS)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source CSV column's type, and count the values that would lose leading zeros in a numeric cast."""
    return deliveries.infer_types(_read_csv_lines(spark, data_dir))


def csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the player totals as CSV, and return them as read back from the files."""
    path = f"{resolve_output_dir(spark, output_dir)}/player_totals.csv"
    exports.write_csv(read_table(spark, data_dir, schemas.PLAYER_TOTALS), path)
    return exports.read_csv(spark, path, schemas.PLAYER_TOTALS.columns)


def csv_export_indexed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the game logs as CSV with a leading row index to preserve order, and return them as read back."""
    path = f"{resolve_output_dir(spark, output_dir)}/game_logs.csv"
    columns = schemas.GAME_LOGS.delivered
    exports.write_indexed_csv(
        read_table(spark, data_dir, schemas.GAME_LOGS), path, ["row_ord"], list(columns)
    )
    return exports.read_csv(spark, path, {exports.ROW_INDEX: "bigint", **columns})


def ratings_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Unpack the source CSV files into one directory per kind, and compute player ratings from them."""
    folder = resolve_output_dir(spark, output_dir)
    deliveries.unpack_texts(
        read_table(spark, data_dir, schemas.CSV_FILES), f"{folder}/delivered"
    )
    return rate_csv_folders(spark, f"{folder}/delivered", folder, settings)


def rate_csv_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute player ratings from CSV files stored in one directory per input table, such as ``game_logs/``.

    Totals are deduplicated, keeping the last row by file name and line order. Writes the cleaned game logs
    and the ratings as CSV; lines that cannot be imported go to ``rejects``.
    """
    folder = resolve_output_dir(spark, output_dir)
    league = load_league_from_csv(spark, data_dir, folder, settings)
    ratings_df = ranked_ratings(league).drop("ws_rank")
    outputs = {"cleaned_game_logs": league.games, "player_ratings": ratings_df}
    run_concurrently(
        partial(exports.write_csv, df, f"{folder}/{name}.csv")
        for name, df in outputs.items()
    )
    return ratings_df


def import_csv_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert CSV files stored in one directory per input table into a data directory for the other jobs.

    Also imports ``selections`` (headers Player and Years) if present. Returns each table's row count.
    """
    folder = resolve_output_dir(spark, output_dir)
    inputs = dict(load_league_from_csv(spark, data_dir, folder, DEFAULTS).given)
    selections_path = f"{data_dir}/{schemas.SELECTIONS.name}"
    if folders.exists(spark, selections_path):
        selections_df = exports.read_csv(
            spark,
            selections_path,
            schemas.SELECTIONS.columns,
            schemas.LABEL_HEADERS,
            strict=True,
        )
        inputs[schemas.SELECTIONS.name] = selections_df.dropna()

    def write_and_count(table: schemas.Table) -> DataFrame:
        target_table = StoredTable(spark, table_path(folder, table), table.columns)
        target_table.overwrite(
            inputs[table.name].withColumn("loaded_at", F.localtimestamp())
        )
        return target_table.read().select(
            F.lit(table.name).alias("table_name"), F.count("*").alias("n_rows")
        )

    return union_by_name(
        run_concurrently(
            partial(write_and_count, table)
            for table in schemas.INPUT_TABLES
            if table.name in inputs
        )
    )


def load_league_from_csv(
    spark: SparkSession, csv_dir: str, folder: str, settings: Settings
) -> League:
    """Build a ``League`` from CSV directories, writing the parsed and rejected lines to ``folder``.

    Game logs preserve file order. Totals are deduplicated, keeping the last row per key.
    """
    parsed_df, rejects_df = deliveries.import_folders(
        spark, csv_dir, f"{folder}/csv_lines.parquet"
    )
    StoredTable.write(rejects_df, f"{folder}/{_REJECTS_PATH}")
    order = deliveries.FILE_ORDER
    inputs = {
        table.name: _select_accepted_rows(parsed_df, table, order)
        for table in schemas.RATING_INPUTS
    }
    inputs[schemas.GAME_LOGS.name] = with_row_number(
        inputs[schemas.GAME_LOGS.name], order, "row_ord", start=0
    )
    for totals_table in (schemas.PLAYER_TOTALS, schemas.TEAM_TOTALS):
        inputs[totals_table.name] = last_per_key(
            inputs[totals_table.name], totals_table.key, order
        )
    return League(spark, csv_dir, settings, inputs)


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.lines_of_texts(read_table(spark, data_dir, schemas.CSV_FILES))


def _select_accepted_rows(
    rows: DataFrame, table: schemas.Table, order: list[str]
) -> DataFrame:
    return (
        filter_accepted(rows)
        .filter(F.col("kind") == table.name)
        .selectExpr(*order, *table.delivered)
    )
