"""Loaders that write fetched rows to stored tables. Each is idempotent and safe to rerun after a failure."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rimcast import schemas
from rimcast.functions.numbers import finite_or_null
from rimcast.operators import box_scores, history
from rimcast.operators.games import (
    clean_games,
    game_seasons,
    find_unloaded_games,
    with_padded_ids,
)
from rimcast.operators.numbering import with_row_number
from rimcast.operators.relational import (
    first_per_key,
    last_per_key,
    apply_bloom_filter,
    union_by_name,
)
from rimcast.runtime import (
    broadcast_keys,
    fits_broadcast,
    materialize,
    run_concurrently,
    repartition_small_scan,
)
from rimcast.settings import GameWindow, SeasonRange
from rimcast.sources.cells import filter_accepted, filter_rejected
from rimcast.sources.layered import LayeredTable
from rimcast.sources.payloads import (
    BOX_TABLES,
    FETCH_ORDER,
    LANDING_ORDER,
    SEASON_TABLES,
    box_rows,
    select_fetched_rows,
    parse_season_rows,
)
from rimcast.sources.stored import PartitionedTable, StoredTable
from rimcast.sources.tables import table_path

_REJECT_COLUMNS = {
    "payload_id": "bigint",
    "row_pos": "int",
    "reason": "string",
    "rejected_text": "string",
}


@dataclass(frozen=True)
class Quarantine:
    """Stores a feed's invalid payloads and rows with missing keys, along with the reject reason and raw text."""

    table: StoredTable

    @classmethod
    def for_seasons(cls, spark: SparkSession, folder: str) -> "Quarantine":
        columns = {"endpoint": "string", "season": "string"} | _REJECT_COLUMNS
        return cls(
            StoredTable(
                spark, table_path(f"{folder}/rejects", schemas.SEASON_PAYLOADS), columns
            )
        )

    @classmethod
    def for_games(cls, spark: SparkSession, folder: str) -> "Quarantine":
        columns = {"game_id": "string", "target": "string"} | _REJECT_COLUMNS
        return cls(
            StoredTable(
                spark, table_path(f"{folder}/rejects", schemas.BOX_PAYLOADS), columns
            )
        )

    def add(self, rows: DataFrame) -> None:
        """Append new rejects from the parsed ``rows``. The check is per row, so a rerun completes a partial write."""
        reject_key = F.struct(
            *(
                name
                for name in ("payload_id", "target", "row_pos")
                if name in self.table.columns
            )
        )
        existing_keys = self.table.read().select(reject_key.alias("recorded"))
        self.table.append(
            filter_rejected(rows)
            .join(existing_keys, reject_key == F.col("recorded"), "left_anti")
            .hint("rebalance")
        )

    def replace(self, rows: DataFrame) -> None:
        self.table.overwrite(filter_rejected(rows).hint("rebalance"))


@dataclass(frozen=True)
class BoxScoreStore:
    """The player and team box score tables and their quarantine.

    Games are partitioned by the season of their first log row, which is stable as the log grows. Games that
    were not yet logged when the store was initialized go in the null partition, which every lookup also scans.
    """

    players: PartitionedTable
    teams: PartitionedTable
    quarantine: Quarantine

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        players_path: str,
        teams_path: str,
        quarantine: Quarantine,
    ) -> "BoxScoreStore":
        """Return a store backed by the tables at the given paths."""
        metadata_columns = {
            "payload_id": "bigint",
            "row_pos": "int",
            "season": "string",
        }
        return cls(
            PartitionedTable(
                spark,
                players_path,
                schemas.PLAYER_BOX_SCORES.columns | metadata_columns,
            ),
            PartitionedTable(
                spark, teams_path, schemas.TEAM_BOX_SCORES.columns | metadata_columns
            ),
            quarantine,
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "BoxScoreStore":
        players_path = table_path(folder, schemas.PLAYER_BOX_SCORES)
        teams_path = table_path(folder, schemas.TEAM_BOX_SCORES)
        return cls.at(
            spark, players_path, teams_path, Quarantine.for_games(spark, folder)
        )

    def start_from(
        self,
        player_box_scores: DataFrame,
        team_box_scores: DataFrame,
        logged_games: DataFrame,
    ) -> None:
        """Initialize any missing tables from the given box scores. ``logged_games`` supplies each game's season."""
        sources = ((self.players, player_box_scores), (self.teams, team_box_scores))
        if initial_loads := [
            (table, box_scores.normalize_box_scores(rows))
            for table, rows in sources
            if not table.exists()
        ]:
            seasons = materialize(logged_games.select("game_id", "season"))
            # Shuffle the box scores only once: by season, or for the join if the lookup is too large to broadcast.
            if fits_broadcast(seasons.count()):
                seasons = F.broadcast(seasons)
            else:
                seasons = seasons.hint("shuffle_hash")
                initial_loads = [
                    (table.without_shuffle(), rows) for table, rows in initial_loads
                ]
            run_concurrently(
                partial(table.start_from, rows.join(seasons, "game_id", "left"))
                for table, rows in initial_loads
            )

    def covering(self, seasons: Collection[str]) -> list[DataFrame]:
        """Read the given season partitions, plus the null partition, from the player and team tables."""
        return [
            table.read_partitions({*seasons, None}).drop("season")
            for table in (self.players, self.teams)
        ]

    def read(self) -> DataFrame:
        """Return the union of both tables, with ``target`` identifying each row's table."""
        tables = {"player": self.players, "team": self.teams}
        return union_by_name(
            table.read().withColumn("target", F.lit(target))
            for target, table in tables.items()
        )

    def load(self, games: DataFrame, payloads: DataFrame, reload: bool = False) -> None:
        """Load the ``games`` missing from each table, using the first payload that has rows for that table.

        ``games`` supplies each game's ``season`` partition, and only seasons that have payloads are read.
        Payloads for other games, or for games already in both tables, are skipped before parsing. With
        ``reload``, both tables are rebuilt instead from each game's latest payload that has rows.
        """
        fetched_games = games.join(
            with_padded_ids(payloads).select("game_id").distinct(),
            "game_id",
            "left_semi",
        )
        candidate_games = materialize(
            fetched_games.groupBy("game_id").agg(F.min("season").alias("season"))
        )
        if reload:
            games_to_load = candidate_games.withColumns(
                {"needs_players": F.lit(True), "needs_teams": F.lit(True)}
            )
        else:
            games_to_load = materialize(
                find_unloaded_games(
                    candidate_games,
                    *self.covering(self.players.partitions_of(candidate_games)),
                )
            )
        games_to_load = broadcast_keys(games_to_load, games_to_load.count())
        payloads_to_parse = with_padded_ids(
            repartition_small_scan(payloads, "payload_id")
        ).join(games_to_load, "game_id", "left_semi")
        rows = materialize(box_rows(payloads_to_parse))

        def write_table(
            table: PartitionedTable, target: str, flag_column: str
        ) -> Callable[[], None] | None:
            accepted_rows = filter_accepted(rows).filter(F.col("target") == target)
            preferred_payloads = (
                box_scores.get_latest_payloads(accepted_rows)
                if reload
                else box_scores.get_first_payloads(accepted_rows)
            )
            selected_payloads = preferred_payloads.join(
                games_to_load.filter(flag_column), "game_id"
            ).select("payload_id", "season")
            rows_to_write = accepted_rows.join(
                selected_payloads, "payload_id"
            ).withColumnRenamed("fetched_at", "loaded_at")
            return (
                table.overwrite(rows_to_write)
                if reload
                else table.prepare_append(rows_to_write)
            )

        commits = run_concurrently(
            [
                partial(write_table, self.players, "player", "needs_players"),
                partial(write_table, self.teams, "team", "needs_teams"),
                partial(self.quarantine.add, rows),
            ]
        )
        # A loaded game's payloads are never parsed again, so commit the appends only after its rejects are written.
        run_concurrently(filter(None, commits))


@dataclass(frozen=True)
class TotalsStore:
    """Player or team totals, partitioned by season, keeping the latest fetch for each key.

    ``outcome`` records whether a row is from the initial load (``kept``), ``replaced`` or ``inserted``.
    """

    table: PartitionedTable
    declared: schemas.Table

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, schema: schemas.Table
    ) -> "TotalsStore":
        columns = schema.columns | {"outcome": "string"} | FETCH_ORDER
        return cls(PartitionedTable(spark, table_path(folder, schema), columns), schema)

    def start_from(self, totals: DataFrame) -> None:
        self.table.start_from(
            totals.withColumns(
                {"mins": finite_or_null("mins"), "outcome": F.lit("kept")}
            )
        )

    def merge(self, rows: DataFrame) -> None:
        """Upsert this table's records from the checkpointed season ``rows``, rewriting only changed partitions."""
        fetched = select_fetched_rows(rows, self.declared)
        key = list(self.declared.key)
        season_counts = self.table.partitions_of(fetched)
        if not season_counts:
            return
        fetched_keys = broadcast_keys(
            fetched.select(key).distinct(), season_counts.total()
        )
        stored = self.table.read_partitions(season_counts)
        candidates = (
            stored
            if fits_broadcast(season_counts.total())
            else apply_bloom_filter(stored, fetched, key)
        )
        matched_rows = candidates.join(fetched_keys, key, "left_semi")
        in_initial_load = F.expr("any(outcome != 'inserted') AS original")
        # Fetched rows have a null outcome, so the stored copy of the same fetch wins the tie-break.
        latest_rows = last_per_key(
            union_by_name([matched_rows, fetched]),
            key,
            [*FETCH_ORDER, "outcome"],
            in_initial_load,
        )
        changes = latest_rows.filter("outcome IS NULL").withColumn(
            "outcome", F.expr("IF(original, 'replaced', 'inserted')")
        )
        self.table.upsert(materialize(changes), key)


@dataclass(frozen=True)
class GameLogStore:
    """The append-only game log, partitioned by season.

    Each fetch is committed atomically, with the next unused ``row_ord`` as the table's high-water mark. After a
    partial write, a rerun could number the remaining rows out of order and change which team a game counts for.
    """

    table: PartitionedTable
    declared = schemas.GAME_LOGS

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "GameLogStore":
        columns = cls.declared.columns | {"payload_id": "bigint"}
        return cls(PartitionedTable(spark, table_path(folder, cls.declared), columns))

    def start_from(self, logs: DataFrame) -> None:
        self.table.start_from(with_padded_ids(logs))

    def merge(self, rows: DataFrame) -> None:
        """Append the first fetched row for each new (game, team) key, continuing the ``row_ord`` sequence."""
        key = ["game_id", "team_id"]
        incoming = materialize(
            first_per_key(
                with_padded_ids(select_fetched_rows(rows, self.declared)),
                key,
                LANDING_ORDER,
            )
        )
        n_incoming, *id_range = incoming.selectExpr(
            "count(*)", "min(game_id)", "max(game_id)"
        ).first()
        if not n_incoming:
            return
        # A game's stored season may differ from its fetched season, so prune files by game id range only.
        stored = self.table.read()
        incoming_keys = broadcast_keys(incoming.select(key), n_incoming)
        existing_keys = (
            stored.filter(F.col("game_id").between(*id_range))
            .join(incoming_keys, key, "left_semi")
            .select(key)
            .distinct()
        )
        next_ord = (
            self.table.manifest().mark
            or stored.selectExpr("coalesce(max(row_ord) + 1, 0)").first()[0]
        )
        new_rows = with_row_number(
            incoming.join(existing_keys, key, "left_anti"),
            LANDING_ORDER,
            "row_ord",
            start=next_ord,
        )
        if n_new := new_rows.count():
            self.table.append(new_rows, mark=next_ord + n_new)


@dataclass(frozen=True)
class TotalsHistory:
    """The full version history of each player's totals.

    All fetches are retained, even unchanged ones, because a late-arriving fetch can split a version in two.
    """

    fetches: LayeredTable
    versions: PartitionedTable
    declared = schemas.PLAYER_TOTALS

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "TotalsHistory":
        columns = cls.declared.columns | FETCH_ORDER
        return cls(
            LayeredTable.at(
                spark,
                f"{folder}/fetches.parquet",
                columns,
                F.col("season"),
                history.one_per_fetch,
            ),
            PartitionedTable(
                spark, f"{folder}/versions.parquet", history.VERSION_COLUMNS
            ),
        )

    def merge(self, rows: DataFrame) -> None:
        """Ingest player totals from the checkpointed season ``rows`` and rebuild history for affected players only."""
        fetched = select_fetched_rows(rows, self.declared)
        key = list(self.declared.key)
        player_keys = materialize(fetched.select(key).distinct())
        if n_players := player_keys.count():
            self.fetches.add(fetched)
            player_fetches = self.fetches.near(player_keys).join(
                broadcast_keys(player_keys, n_players), key, "left_semi"
            )
            self.versions.upsert(
                materialize(
                    history.build_totals_history(history.one_per_fetch(player_fetches))
                ),
                key,
            )


def load_seasons(
    payloads: DataFrame,
    seasons: SeasonRange,
    stores: Sequence[TotalsStore | GameLogStore | TotalsHistory],
    quarantine: Quarantine,
) -> None:
    """Parse the season payloads relevant to ``stores`` once and merge the rows into each store."""
    rows = materialize(
        parse_season_rows(payloads, seasons, [store.declared for store in stores])
    )
    run_concurrently(
        [
            *(partial(store.merge, rows) for store in stores),
            partial(quarantine.add, rows),
        ]
    )


def publish_raw_tables(
    payloads: DataFrame, seasons: SeasonRange, folder: str
) -> dict[str, DataFrame]:
    """Write the three season tables to ``folder`` from season payloads alone and return them by name.

    Game logs are numbered in landing order. Player and team totals are deduplicated to the latest fetch per key.
    """
    rows = materialize(parse_season_rows(payloads, seasons))

    def write_table(table: schemas.Table) -> tuple[str, DataFrame]:
        fetched = select_fetched_rows(rows, table)
        if table is schemas.GAME_LOGS:
            rows_to_write = with_row_number(fetched, LANDING_ORDER, "row_ord", start=0)
        else:
            rows_to_write = last_per_key(fetched, table.key, list(FETCH_ORDER))
        return table.name, StoredTable.write(rows_to_write, table_path(folder, table))

    write_rejects = partial(
        Quarantine.for_seasons(payloads.sparkSession, folder).replace, rows
    )
    return dict(
        run_concurrently(
            [*(partial(write_table, table) for table in SEASON_TABLES), write_rejects]
        )[:-1]
    )


@dataclass(frozen=True)
class InputStores:
    """The five input tables for the ratings and the cleaned game list, stored in one folder."""

    logs: GameLogStore
    player_totals: TotalsStore
    team_totals: TotalsStore
    boxes: BoxScoreStore
    games: PartitionedTable
    quarantine: Quarantine

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "InputStores":
        return cls(
            GameLogStore.in_folder(spark, folder),
            TotalsStore.in_folder(spark, folder, schemas.PLAYER_TOTALS),
            TotalsStore.in_folder(spark, folder, schemas.TEAM_TOTALS),
            BoxScoreStore.in_folder(spark, folder),
            PartitionedTable(
                spark,
                table_path(folder, schemas.CLEANED_GAME_LOGS),
                schemas.CLEANED_GAME_LOGS.columns,
            ),
            Quarantine.for_seasons(spark, folder),
        )

    @property
    def season_stores(self) -> tuple[GameLogStore | TotalsStore, ...]:
        """The stores loaded from season payloads."""
        return self.logs, self.player_totals, self.team_totals

    def start_from(self, tables: Mapping[str, DataFrame], window: GameWindow) -> None:
        """Initialize any missing tables from ``tables``, which is keyed by table name."""
        logs = tables[schemas.GAME_LOGS.name]
        box_tables = (tables[table.name] for table in BOX_TABLES.values())
        box_task = partial(self.boxes.start_from, *box_tables, game_seasons(logs))
        season_tasks = [
            partial(store.start_from, tables[store.declared.name])
            for store in self.season_stores
        ]
        run_concurrently(
            [
                box_task,
                *season_tasks,
                partial(self.games.start_from, clean_games(logs, window)),
            ]
        )

    def list_games(self, game_ids: DataFrame, window: GameWindow) -> None:
        """Clean the log rows for ``game_ids`` and upsert them into the game list. Other games are not reprocessed."""
        log_rows = self.logs.table.read().join(game_ids, "game_id", "left_semi")
        self.games.upsert(materialize(clean_games(log_rows, window)), ["row_ord"])

    def read(self, box_seasons: Collection[str] = ()) -> dict[str, DataFrame]:
        """Return the tables by name. Box scores are limited to ``box_seasons`` and the null partition."""
        return {
            schemas.CLEANED_GAME_LOGS.name: self.games.read(),
            **{
                table.name: rows
                for table, rows in zip(
                    BOX_TABLES.values(), self.boxes.covering(box_seasons)
                )
            },
            **{store.declared.name: store.table.read() for store in self.season_stores},
        }


@dataclass(frozen=True)
class Backlog:
    """The payloads of one feed that a job has not fully processed, tracked with a table of processed ids."""

    handled: StoredTable
    ids: DataFrame

    @classmethod
    def of(cls, payloads: DataFrame, path: str) -> "Backlog":
        handled = StoredTable(payloads.sparkSession, path, {"payload_id": "bigint"})
        return cls(
            handled,
            materialize(
                payloads.select("payload_id").join(
                    handled.read(), "payload_id", "left_anti"
                )
            ),
        )

    @cached_property
    def extent(self) -> Row:
        """The backlog's ``size`` and its ``first`` and ``last`` payload ids."""
        return self.ids.selectExpr(
            "count(*) AS size", "min(payload_id) AS first", "max(payload_id) AS last"
        ).first()

    def among(self, rows: DataFrame) -> DataFrame:
        """Filter payloads, or rows derived from them, to those in the backlog."""
        # Ids increase in landing order, so the range filter lets Parquet skip older files using min/max statistics.
        rows_in_range = rows.filter(
            F.col("payload_id").between(self.extent.first, self.extent.last)
        )
        return rows_in_range.join(
            broadcast_keys(self.ids, self.extent.size), "payload_id", "left_semi"
        )

    def in_parts(self, max_batches: int) -> list["Backlog"]:
        """Split the backlog into at most ``max_batches`` batches of roughly equal size, in landing order."""
        quantiles = [index / max_batches for index in range(1, max_batches)]
        (split_points,) = self.ids.agg(
            F.percentile_approx("payload_id", [*quantiles, 1.0])
        ).first()
        bounds = (
            sorted({self.extent.first - 1, *split_points, self.extent.last})
            if split_points
            else []
        )
        predicates = (
            F.col("payload_id").between(lower + 1, upper)
            for lower, upper in pairwise(bounds)
        )
        return [
            Backlog(self.handled, self.ids.filter(predicate))
            for predicate in predicates
        ]

    def mark_handled(self) -> None:
        if self.extent.size:
            self.handled.append(self.ids)
