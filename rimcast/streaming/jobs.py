"""Transformations and micro-batch sinks for each streaming job.

Spark may reprocess a batch after a restart, so every sink here is
idempotent. There are no watermarks: late rows are never dropped. Where any key can change at any time,
a batch is stored as delta files that are merged on read, which keeps write amplification low.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rimcast import schemas
from rimcast.functions.calendar import is_in_date_window, parse_leading_date
from rimcast.operators import box_scores, games, labels, rates
from rimcast.operators.relational import union_by_name
from rimcast.runtime import configured, materialize, force_skew_join_optimization
from rimcast.settings import (
    DEFAULTS,
    RATE_FEATURES,
    GameWindow,
    LabelYears,
    SeasonRange,
)
from rimcast.sources import pages, payloads
from rimcast.sources.layered import LayeredTable
from rimcast.sources.loaders import BoxScoreStore, Quarantine, TotalsStore, load_seasons
from rimcast.sources.stored import PartitionedTable

log = logging.getLogger(__name__)

FILES_PER_BATCH = DEFAULTS.streams.files_per_batch
BUCKETS = DEFAULTS.streams.buckets

# By default Spark ignores a file whose timestamp is a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"

# Use a shuffled hash join to avoid sorting when all partitions of one side fit Spark's default advisory size.
_HASH_JOIN_CONFIG = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

_COUNTED_COLUMNS = schemas.PLAYER_BOX_SCORES.columns | {"season": "string"}
_SUM_COLUMNS = {
    "box_rows": "bigint",
    **{f"{name}_sum": "double" for name in RATE_FEATURES},
    **{f"{name}_count": "bigint" for name in RATE_FEATURES},
}
_APPEARANCE_COLUMNS = {
    "player_name": "string",
    "appearances": "int",
    "season_years": "array<int>",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream of changes, with callbacks to write a micro-batch to the target table and to read that table."""

    changes: DataFrame
    store_batch: Callable[[DataFrame], None]
    read: Callable[[], DataFrame]

    def start(self, checkpoint_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from ``checkpoint_dir`` and checkpointing after each batch.

        With an ``interval`` such as ``"1 minute"`` the job keeps running; without one, it stops after
        processing all available data.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.changes.writeStream.outputMode("update").foreachBatch(self._store)
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        self.store_batch(batch)
        log.info("Stored batch %d", batch_id)


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: schemas.Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the table's rows from the Parquet files in ``landing_dir``, oldest files first."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=_UNLIMITED_FILE_AGE,
        maxFilesPerTrigger=files_per_batch,
    )
    return reader.schema(schemas.to_ddl(table.columns)).parquet(landing_dir)


def box_score_loader(
    responses: DataFrame, game_list: DataFrame, store: BoxScoreStore
) -> StreamJob:
    """Build a job that loads each listed game once, from the first response that has rows for it."""
    return StreamJob(responses, partial(store.load, game_list), store.read)


def totals_merger(
    responses: DataFrame,
    seasons: SeasonRange,
    store: TotalsStore,
    quarantine: Quarantine,
) -> StreamJob:
    """Build a job that merges player or team totals from season responses. Older fetches never overwrite newer ones."""
    return StreamJob(
        responses,
        lambda batch: load_seasons(batch, seasons, [store], quarantine),
        store.table.read,
    )


def game_cleaner(
    game_logs: DataFrame, window: GameWindow, output_dir: str, buckets: int = BUCKETS
) -> StreamJob:
    """Build a job that maintains the eligible games. A late row from earlier in the log can add, move or remove a game.

    Each game's first row must be retained indefinitely, so it is stored in the table instead of Spark's state store.
    If that row falls outside the date window, it is stored as a tombstone that hides the game.
    """
    columns = schemas.CLEANED_GAME_LOGS.columns
    select_first_logged = partial(games.first_logged, both_teams=window.both_teams)
    path = f"{output_dir}/cleaned_game_logs.parquet"
    stored_columns = columns | {"counts": "boolean"}
    cleaned_table = LayeredTable.at(
        game_logs.sparkSession,
        path,
        stored_columns,
        _hash_bucket("game_id", buckets),
        select_first_logged,
    )
    flagged_logs = game_logs.select(*columns).withColumns(
        {"counts": is_in_date_window(window), "game_date": parse_leading_date()}
    )
    return StreamJob(
        flagged_logs,
        cleaned_table.add,
        lambda: cleaned_table.read().filter("counts").drop("counts"),
    )


def rate_averager(
    player_box_scores: DataFrame,
    game_list: DataFrame,
    output_dir: str,
    buckets: int = BUCKETS,
) -> StreamJob:
    """Keep each player's season averages. A row that is delivered again counts once; a revised one anew.

    Every counted row has to be remembered for good. They are kept in a table, by season and player bucket,
    rather than in Spark's state, which would grow without bound on the executors. The averages are stored as sums
    and counts, each delta marked with the last commit of counted rows that it covers, so none is added twice.
    """
    spark = player_box_scores.sparkSession
    bucket = _hash_bucket("player_id", buckets)
    sums_schema = {"player_id": "bigint", "season": "string"} | _SUM_COLUMNS
    partition_key = F.concat_ws("_", "season", bucket)
    dedup_table = LayeredTable.at(
        spark,
        f"{output_dir}/counted_rows.parquet",
        _COUNTED_COLUMNS,
        partition_key,
        lambda df: df,
    )
    sums_table = LayeredTable.at(
        spark,
        f"{output_dir}/player_season_sums.parquet",
        sums_schema,
        bucket,
        _merge_partial_sums,
    )

    def process_batch(batch: DataFrame) -> None:
        eligible_rows = rates.join_eligible_games(
            box_scores.normalize_box_scores(batch), game_list
        )
        # Duplicates share the same game and team, so deduplication reuses the join's shuffle.
        with force_skew_join_optimization(batch.sparkSession), configured(
            batch.sparkSession, _HASH_JOIN_CONFIG
        ):
            incoming = materialize(
                eligible_rows.groupBy(*_COUNTED_COLUMNS).count().drop("count")
            )
        dedup_table.add(
            _filter_new_rows(incoming, dedup_table.near(incoming), "loaded_at"),
            compact=False,
        )
        pending_rows = dedup_table.deltas.read(
            after_commit=sums_table.deltas.manifest().mark
        )
        partial_aggregates = {f"{name}_sum": F.col(name) for name in RATE_FEATURES} | {
            "box_rows": F.lit(1)
        }
        partial_aggregates |= {
            f"{name}_count": F.isnotnull(name).cast("int") for name in RATE_FEATURES
        }
        sums_table.add(
            pending_rows.withColumns(partial_aggregates),
            mark=dedup_table.deltas.manifest().number,
        )
        dedup_table.compact()

    mean_exprs = (
        f"try_divide({name}_sum, {name}_count) AS {name}" for name in RATE_FEATURES
    )
    output_exprs = [*schemas.PLAYER_SEASON, "box_rows", *mean_exprs]
    return StreamJob(
        player_box_scores,
        process_batch,
        lambda: sums_table.read().selectExpr(*output_exprs),
    )


def fetch_monitor(responses: DataFrame, path: str) -> StreamJob:
    """Build a job that counts received and rejected game responses per fetch date and hour."""
    parsed = payloads.parse_payloads(responses, len(payloads.BOX_TABLES))
    by_hour = parsed.groupBy(
        F.to_date("fetched_at").alias("fetch_date"),
        F.hour("fetched_at").alias("fetch_hour"),
    )
    hourly_metrics = by_hour.agg(
        F.count("*").alias("payloads"),
        F.count("reason").alias("rejected"),
        F.expr("count(reason) / count(*) AS reject_share"),
        F.expr("sum(coalesce(length(body), 0)) AS body_chars"),
    )
    output_df = hourly_metrics.withColumn("folder", F.col("fetch_date").cast("string"))
    table = PartitionedTable(
        output_df.sparkSession, path, dict(output_df.dtypes), "folder"
    )
    keys = ["fetch_date", "fetch_hour"]
    return StreamJob(
        output_df,
        lambda batch: table.upsert(materialize(batch), keys),
        lambda: table.read().drop("folder"),
    )


def selection_counter(
    roster_pages: DataFrame,
    aliases: DataFrame,
    years: LabelYears,
    path: str,
    buckets: int = BUCKETS,
) -> StreamJob:
    """Build a job that maintains each player's set of selection years."""

    def merge_appearances(df: DataFrame) -> DataFrame:
        return labels.aggregate_appearances(
            df.withColumn("season_year", F.explode("season_years"))
        )

    table = LayeredTable.at(
        aliases.sparkSession,
        path,
        _APPEARANCE_COLUMNS,
        _hash_bucket("player_name", buckets),
        merge_appearances,
    )
    selections = labels.canonicalize_selections(
        pages.extract_selected_names(roster_pages, years), aliases
    )
    return StreamJob(
        selections.selectExpr("player_name", "array(season_year) AS season_years"),
        table.add,
        table.read,
    )


def _hash_bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), buckets).cast("string")


def _merge_partial_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*schemas.PLAYER_SEASON).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _filter_new_rows(
    incoming: DataFrame, existing: DataFrame, timestamp_column: str
) -> DataFrame:
    """Return the ``incoming`` rows not in ``existing``. Only rows in the overlapping time range are shuffled."""
    existing_in_range = existing.filter(
        _build_time_range_filter(incoming, timestamp_column)
    )
    row_struct = F.struct(*incoming.columns)
    may_be_duplicate = F.coalesce(
        _build_time_range_filter(existing_in_range, timestamp_column), F.lit(False)
    )
    existing_structs = existing_in_range.select(row_struct.alias("known"))
    new_in_range = incoming.filter(may_be_duplicate).join(
        existing_structs, row_struct == F.col("known"), "left_anti"
    )
    return union_by_name([incoming.filter(~may_be_duplicate), new_in_range])


def _build_time_range_filter(df: DataFrame, timestamp_column: str) -> Column:
    """Build a time range predicate that matches any duplicate of a row in ``df`` and enables Parquet file skipping."""
    bounds = df.agg(
        F.min(timestamp_column).cast("string"), F.max(timestamp_column).cast("string")
    ).first()
    return F.col(timestamp_column).between(
        *(F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    ) | F.isnull(timestamp_column)
