"""Jobs that keep stored tables up to date as new payloads land.

The data directory is read-only. Each job keeps its tables under ``stored`` in the output directory, initializes
missing tables from the data directory, and is idempotent.
"""

import logging
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast import schemas
from rimcast.operators import box_scores, history
from rimcast.operators.games import with_padded_ids
from rimcast.operators.relational import union_by_name
from rimcast.plans.ingest import BOX_ROW_COLUMNS
from rimcast.plans.league import League
from rimcast.runtime import (
    broadcast_keys,
    materialize,
    resolve_output_dir,
    run_concurrently,
    repartition_small_scan,
)
from rimcast.schemas import PLAYER_SEASON
from rimcast.settings import DEFAULTS, Settings
from rimcast.sources import folders, payloads
from rimcast.sources.cells import filter_accepted
from rimcast.sources.loaders import (
    Backlog,
    BoxScoreStore,
    GameLogStore,
    InputStores,
    Quarantine,
    TotalsHistory,
    TotalsStore,
    load_seasons,
)
from rimcast.sources.stored import PartitionedTable
from rimcast.sources.tables import table_path

log = logging.getLogger(__name__)

_COMPACTED_COLUMNS = {
    "game_id": "string",
    "player_id": "bigint",
    "team_id": "bigint",
    "season": "string",
    **dict.fromkeys(schemas.PLAYER_RATES, "double"),
    "copies": "bigint",
}


def box_score_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load missing games from the payloads into the player and team box-score tables, and return both."""
    league = League(spark, data_dir, settings)
    store = BoxScoreStore.in_folder(spark, _get_store_folder(spark, output_dir))
    store.start_from(
        league[schemas.PLAYER_BOX_SCORES],
        league[schemas.TEAM_BOX_SCORES],
        league.first_log_rows,
    )
    store.load(league.filed_games, league[schemas.BOX_PAYLOADS])
    return store.read().select(*BOX_ROW_COLUMNS)


def box_score_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild both box-score tables from each game's latest payload, overwriting the existing data."""
    league = League(spark, data_dir, settings)
    store = BoxScoreStore.in_folder(spark, _get_store_folder(spark, output_dir))
    store.load(league.filed_games, league[schemas.BOX_PAYLOADS], reload=True)
    return store.read().select(*BOX_ROW_COLUMNS, "row_pos")


def box_score_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite player box scores partitioned by season, deduplicated to the last-loaded row per game and player."""
    table = _open_compacted_table(spark, output_dir)
    table.overwrite(_compact_box_scores(League(spark, data_dir)))
    return table.read()


def box_score_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace refetched games in the compacted table, and report which player rows changed."""
    league = League(spark, data_dir)
    table = _open_compacted_table(spark, output_dir)
    if not table.exists():
        table.start_from(_compact_box_scores(league))

    # Join on the game IDs alone first: most payloads have no stored game, and most stored games have no payload.
    box_payloads = with_padded_ids(league[schemas.BOX_PAYLOADS])
    stored_rows = table.read()
    fetched_game_ids = box_payloads.select("game_id").distinct()
    games = materialize(
        stored_rows.select("game_id", "season")
        .distinct()
        .join(fetched_game_ids, "game_id")
    )
    games = broadcast_keys(games, games.count())

    def parse_refetched_rows() -> DataFrame:
        valid_rows = filter_accepted(
            payloads.box_rows(
                repartition_small_scan(box_payloads, "payload_id").join(
                    games, "game_id", "left_semi"
                )
            )
        )
        latest_rows = box_scores.get_latest_player_rows(
            materialize(valid_rows.filter("target = 'player'").drop("note"))
        )
        return materialize(latest_rows.join(games, "game_id"))

    new_rows, matched_rows = run_concurrently(
        [
            parse_refetched_rows,
            partial(materialize, stored_rows.join(games, "game_id", "left_semi")),
        ]
    )
    old_rows = matched_rows.join(
        new_rows.select("game_id").distinct(), "game_id", "left_semi"
    )
    changes = materialize(box_scores.diff_box_scores(old_rows, new_rows))
    corrected_rows = new_rows.join(
        changes.select("game_id").distinct(), "game_id", "left_semi"
    )
    table.upsert(corrected_rows.withColumn("copies", F.lit(1)), ["game_id"])
    return changes


def _get_store_folder(spark: SparkSession, output_dir: str | None) -> str:
    return f"{resolve_output_dir(spark, output_dir)}/stored"


def _open_compacted_table(
    spark: SparkSession, output_dir: str | None
) -> PartitionedTable:
    path = f"{_get_store_folder(spark, output_dir)}/compact_player_box_scores.parquet"
    return PartitionedTable(spark, path, _COMPACTED_COLUMNS)


def _compact_box_scores(league: League) -> DataFrame:
    return box_scores.get_latest_revisions(
        league[schemas.PLAYER_BOX_SCORES], league.game_seasons.hint("shuffle_hash")
    )


def player_totals_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the most recently fetched player totals into the stored table, and return the table."""
    folder = _get_store_folder(spark, output_dir)
    store = TotalsStore.in_folder(spark, folder, schemas.PLAYER_TOTALS)
    _ingest_season_payloads(League(spark, data_dir, settings), store, folder)
    return store.table.read().selectExpr(
        *schemas.PLAYER_TOTALS.columns, "outcome", "payload_id"
    )


def player_totals_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    loads: int = 3,
) -> DataFrame:
    """Maintain an SCD Type 2 history of fetched player totals, with changed columns and validity intervals.

    Payloads that are new since the last run are split into ``loads`` batches, each committed separately, so an
    interrupted run resumes at the unfinished batch. Late-arriving payloads are placed in the history by fetch time.
    """
    if loads < 1:
        raise ValueError("At least one load is needed")
    season_payloads = League(spark, data_dir)[schemas.SEASON_PAYLOADS]
    folder = f"{resolve_output_dir(spark, output_dir)}/history"
    folders.record_or_verify_settings(spark, folder, settings.seasons)
    store = TotalsHistory.in_folder(spark, folder)
    quarantine = Quarantine.for_seasons(spark, folder)
    for batch in Backlog.of(season_payloads, f"{folder}/loaded.parquet").in_parts(
        loads
    ):
        load_seasons(
            batch.among(season_payloads), settings.seasons, [store], quarantine
        )
        batch.mark_handled()
    return store.versions.read()


def player_totals_as_of(
    spark: SparkSession, data_dir: str, moment: str = "9999-12-31"
) -> DataFrame:
    """Read a point-in-time snapshot of the player totals as of a timestamp such as 2023-07-10T12:00.

    ``data_dir`` is the output directory of ``player_totals_history``.
    """
    versions = TotalsHistory.in_folder(spark, f"{data_dir}/history").versions
    if not versions.exists():
        raise FileNotFoundError(versions.path)
    return history.get_totals_as_of(versions.read(), datetime.fromisoformat(moment))


def game_log_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append fetched rows that are missing from the stored game log, in arrival order, and return the log."""
    folder = _get_store_folder(spark, output_dir)
    store = GameLogStore.in_folder(spark, folder)
    _ingest_season_payloads(League(spark, data_dir, settings), store, folder)
    return store.table.read()


def _ingest_season_payloads(
    league: League, store: TotalsStore | GameLogStore, folder: str
) -> None:
    store.start_from(league[store.declared])
    quarantine = Quarantine.for_seasons(league.spark, folder)
    load_seasons(
        league[schemas.SEASON_PAYLOADS], league.settings.seasons, [store], quarantine
    )


def ratings_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest new payloads into the stored inputs, and recompute ratings for the affected seasons only.

    Returns all stored ratings alongside their pre-refresh values. The job keeps its own copy of the inputs under
    ``refresh``. A payload stays pending until a refresh that includes it completes, so an interrupted run
    loses no data. No inputs are read when there are no new payloads.
    """
    league = League(spark, data_dir, settings)
    folder = f"{resolve_output_dir(spark, output_dir)}/refresh"
    folders.record_or_verify_settings(spark, folder, settings.seasons, settings.window)
    ratings_table = PartitionedTable(
        spark, f"{folder}/player_ratings.parquet", schemas.RATING_COLUMNS
    )
    inputs = InputStores.in_folder(spark, folder)
    feeds = (schemas.SEASON_PAYLOADS, schemas.BOX_PAYLOADS)
    backlogs = [
        Backlog.of(league[feed], table_path(f"{folder}/refreshed", feed))
        for feed in feeds
    ]

    def snapshot_ratings() -> DataFrame:
        if not ratings_table.exists():
            ratings_table.start_from(league.rated(*PLAYER_SEASON))
        snapshot = ratings_table.read().selectExpr(
            *PLAYER_SEASON, "per AS old_per", "ws AS old_ws", "false AS is_new"
        )
        return materialize(snapshot)

    old_ratings, affected_seasons = run_concurrently(
        [snapshot_ratings, partial(_update_inputs, league, inputs, *backlogs)]
    )
    if affected_seasons:
        updated_league = replace(league, given=inputs.read()).limited_to(
            affected_seasons
        )
        updated_league = replace(
            updated_league,
            given=inputs.read(
                box_seasons=ratings_table.partitions_of(updated_league.filed_games)
            ),
        )
        new_ratings = updated_league.rated(*PLAYER_SEASON)
        ratings_table.replace_partitions(
            new_ratings,
            emptied=affected_seasons - set(ratings_table.partitions_of(new_ratings)),
        )
    log.info("Rated %d seasons anew", len(affected_seasons))
    run_concurrently(backlog.mark_handled for backlog in backlogs)
    return (
        ratings_table.read()
        .join(old_ratings, PLAYER_SEASON, "left")
        .fillna({"is_new": True})
    )


def _update_inputs(
    league: League, inputs: InputStores, season_backlog: Backlog, box_backlog: Backlog
) -> set[str]:
    """Ingest pending payloads into the stored inputs, and return the affected seasons.

    The seasons are derived from the stored rows that came from those payloads, regardless of which run wrote them.
    """
    inputs.start_from(
        {table.name: league[table] for table in schemas.RATING_INPUTS},
        league.settings.window,
    )
    affected_dfs, n_new_games, box_payloads = (
        [],
        0,
        box_backlog.among(league[schemas.BOX_PAYLOADS]),
    )
    if season_backlog.extent.size:
        season_payloads = season_backlog.among(league[schemas.SEASON_PAYLOADS])
        load_seasons(
            season_payloads,
            league.settings.seasons,
            inputs.season_stores,
            inputs.quarantine,
        )
        affected_dfs += [
            season_backlog.among(store.table.read()) for store in inputs.season_stores
        ]
        new_game_ids = materialize(
            season_backlog.among(inputs.logs.table.read()).select("game_id").distinct()
        )
        if n_new_games := new_game_ids.count():
            inputs.list_games(
                broadcast_keys(new_game_ids, n_new_games), league.settings.window
            )
    if n_new_games or box_backlog.extent.size:
        updated_league = replace(league, given=inputs.read())
        games = updated_league.filed_games
        if n_new_games:
            # An earlier payload may belong to a game that has only just been logged. Filtering the games
            # instead of the payloads keeps the payload bodies out of this join.
            affected_game_ids = new_game_ids.union(
                with_padded_ids(box_payloads).select("game_id")
            )
            games = games.join(affected_game_ids, "game_id", "left_semi")
            box_payloads = league[schemas.BOX_PAYLOADS]
        inputs.boxes.load(games, box_payloads)
        loaded_game_ids = (
            box_backlog.among(inputs.boxes.read()).select("game_id").distinct()
        )
        affected_dfs.append(updated_league.games.join(loaded_game_ids, "game_id"))
    return (
        set(
            inputs.games.partitions_of(
                union_by_name(df.select("season") for df in affected_dfs)
            )
        )
        if affected_dfs
        else set()
    )
