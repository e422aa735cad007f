"""Jobs that parse raw API payloads into tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast import schemas
from rimcast.operators.relational import union_by_name
from rimcast.runtime import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    repartition_small_scan,
)
from rimcast.settings import DEFAULTS, Settings
from rimcast.sources import payloads
from rimcast.sources.cells import filter_accepted, filter_rejected
from rimcast.sources.loaders import Quarantine
from rimcast.sources.stored import PartitionedTable, StoredTable
from rimcast.sources.tables import read_table, table_path

SEASON_ROW_COLUMNS = (
    "season",
    "game_id",
    "game_date",
    "wl",
    "team_id",
    "player_id",
    "player_name",
    "team_abbreviation",
    "gp",
    "mins",
    *schemas.PLAYER_COUNTS,
)

BOX_ROW_COLUMNS = (
    "target",
    "game_id",
    "team_id",
    "player_id",
    *schemas.PLAYER_RATES,
    "oreb_pct",
    "payload_id",
)


def season_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse the season payloads into game logs, player totals and team totals.

    Overwrites each table under ``ingested``, partitioned by season, and quarantines invalid records in
    ``ingested/rejects``. Returns the union of the three tables, without deduplication.
    """
    ingest_dir = f"{resolve_output_dir(spark, output_dir)}/ingested"
    parsed = materialize(
        payloads.parse_season_rows(
            read_table(spark, data_dir, schemas.SEASON_PAYLOADS), settings.seasons
        )
    )

    def write_table(table: schemas.Table) -> DataFrame:
        stored = PartitionedTable.write(
            payloads.select_fetched_rows(parsed, table), table_path(ingest_dir, table)
        )
        return stored.withColumn("endpoint", F.lit(table.name))

    write_tasks = [partial(write_table, table) for table in payloads.SEASON_TABLES]
    *tables, _ = run_concurrently(
        [
            *write_tasks,
            partial(Quarantine.for_seasons(spark, ingest_dir).replace, parsed),
        ]
    )
    return union_by_name(tables).selectExpr(
        "payload_id", "row_pos", "endpoint", *SEASON_ROW_COLUMNS
    )


def box_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player and team rows of every valid box score payload, without deduplicating repeated fetches."""
    box_payloads = repartition_small_scan(
        read_table(spark, data_dir, schemas.BOX_PAYLOADS), "payload_id"
    )
    return filter_accepted(payloads.box_rows(box_payloads)).select(
        *BOX_ROW_COLUMNS, "row_pos"
    )


def payload_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the rejected payloads of both feeds for refetching, and store them with their response bodies."""
    feeds = {
        "season": (schemas.SEASON_PAYLOADS, 1),
        "box": (schemas.BOX_PAYLOADS, len(payloads.BOX_TABLES)),
    }

    def find_rejects(feed: str, table: schemas.Table, min_tables: int) -> DataFrame:
        parsed = payloads.parse_payloads(
            repartition_small_scan(read_table(spark, data_dir, table), "payload_id"),
            min_tables,
        )
        return filter_rejected(parsed).select(
            F.lit(feed).alias("feed"), "payload_id", "reason", "body"
        )

    rejects = union_by_name(
        find_rejects(feed, *source) for feed, source in feeds.items()
    )
    with_length = rejects.withColumn(
        "body_chars", F.length("body").cast("bigint")
    ).hint("rebalance")
    return StoredTable.write(
        with_length, f"{resolve_output_dir(spark, output_dir)}/rejects/payloads.parquet"
    ).drop("body")


def feed_extra_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write every cell from both feeds whose column is not in the table schemas, along with its row keys."""
    feeds = {
        "season": payloads.extract_season_extras(
            read_table(spark, data_dir, schemas.SEASON_PAYLOADS), settings.seasons
        ),
        "box": payloads.extract_box_extras(
            repartition_small_scan(
                read_table(spark, data_dir, schemas.BOX_PAYLOADS), "payload_id"
            )
        ),
    }
    cells = union_by_name(
        df.select(F.lit(feed).alias("feed"), "*") for feed, df in feeds.items()
    )
    return StoredTable.write(
        cells, f"{resolve_output_dir(spark, output_dir)}/extra_cells.parquet"
    )


def payload_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across season payloads: added, dropped, reordered and empty columns."""
    return payloads.profile_headers(
        read_table(spark, data_dir, schemas.SEASON_PAYLOADS)
    )
