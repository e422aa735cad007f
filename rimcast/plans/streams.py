"""Entry points that incrementally update each streaming job's output table.

The first run replays the input table from the data directory as a stream. Later runs with the same output
directory ingest only the files added to the job's ``landing`` directory since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from rimcast import schemas
from rimcast.plans.ingest import BOX_ROW_COLUMNS
from rimcast.plans.league import League
from rimcast.runtime import resolve_output_dir
from rimcast.settings import DEFAULTS, Settings
from rimcast.sources import folders
from rimcast.sources.loaders import BoxScoreStore, Quarantine, TotalsStore
from rimcast.streaming import jobs
from rimcast.streaming.replay import Replay


def checkpointed_box_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load box score responses in checkpointed micro-batches, so a restart neither loses nor duplicates rows."""
    league = League(spark, data_dir, settings)
    job_dir = _prepare_job_dir(spark, output_dir, "box_load", settings.window)
    store = BoxScoreStore.in_folder(spark, job_dir)
    loaded_df = _build_replay(
        league, schemas.BOX_PAYLOADS, "payload_id", job_dir
    ).through(
        lambda responses: jobs.box_score_loader(responses, league.filed_games, store),
        strict_order=True,
    )
    return loaded_df.select(*BOX_ROW_COLUMNS, "row_pos")


def stream_clean_game_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update the eligible games from game log rows, which may arrive out of order."""
    window = settings.window
    buckets = settings.streams.buckets
    job_dir = _prepare_job_dir(spark, output_dir, "game_cleaning", window, buckets)
    return _build_replay(
        League(spark, data_dir, settings), schemas.GAME_LOGS, "row_ord", job_dir
    ).through(lambda logs: jobs.game_cleaner(logs, window, job_dir, buckets))


def stream_player_season_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Keep each player's season averages current as box scores arrive, counting redelivered rows once."""
    league = League(spark, data_dir, settings)
    buckets = settings.streams.buckets
    job_dir = _prepare_job_dir(
        spark, output_dir, "player_rates", settings.window, buckets
    )
    return _build_replay(
        league, schemas.PLAYER_BOX_SCORES, "unix_date(date(loaded_at))", job_dir
    ).through(
        lambda box_scores: jobs.rate_averager(
            box_scores, league.games, job_dir, buckets
        )
    )


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Monitor a long-running fetch with hourly counts of received and failed game responses."""
    job_dir = _prepare_job_dir(spark, output_dir, "fetch_health")
    return _build_replay(
        League(spark, data_dir, settings), schemas.BOX_PAYLOADS, "payload_id", job_dir
    ).through(
        lambda responses: jobs.fetch_monitor(
            responses, f"{job_dir}/hourly_counts.parquet"
        )
    )


def stream_selection_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally update each player's selection years as roster pages arrive."""
    league = League(spark, data_dir, settings)
    years = settings.labels
    buckets = settings.streams.buckets
    job_dir = _prepare_job_dir(spark, output_dir, "selection_counts", years, buckets)
    return _build_replay(league, schemas.ROSTER_PAGES, "page_id", job_dir).through(
        lambda pages: jobs.selection_counter(
            pages, league.aliases, years, f"{job_dir}/appearances.parquet", buckets
        )
    )


def stream_team_totals_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert team totals as season responses arrive, keeping the latest fetch for each key."""
    league = League(spark, data_dir, settings)
    job_dir = _prepare_job_dir(spark, output_dir, "totals_merge", settings.seasons)
    store = TotalsStore.in_folder(spark, job_dir, schemas.TEAM_TOTALS)
    store.start_from(league[schemas.TEAM_TOTALS])
    merged_df = _build_replay(
        league, schemas.SEASON_PAYLOADS, "payload_id", job_dir
    ).through(
        lambda responses: jobs.totals_merger(
            responses, settings.seasons, store, Quarantine.for_seasons(spark, job_dir)
        )
    )
    return merged_df.selectExpr(*schemas.TEAM_TOTALS.columns, "payload_id")


def _prepare_job_dir(
    spark: SparkSession, output_dir: str | None, name: str, *fixed_settings: object
) -> str:
    """Return the job directory and check that ``fixed_settings`` are unchanged, since rows are never reprocessed."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/{name}"
    folders.record_or_verify_settings(spark, job_dir, *fixed_settings)
    return job_dir


def _build_replay(
    league: League, table: schemas.Table, order: str, folder: str
) -> Replay:
    return Replay(league[table], table, order, folder, league.settings.streams)
