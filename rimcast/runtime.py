"""Execution helpers: checkpointing, scratch directories, size-checked broadcasts and concurrent actions."""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

MAX_SUMMARY_ROWS = 10_000
MAX_BROADCAST_KEYS = 1_000_000

_MAX_ESTIMATE_DIGITS = 60

# Treat a join partition as skewed above twice the median size. Spark never splits one below the advisory size.
_SKEW_JOIN_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "0",
}

T = TypeVar("T")

_checkpoint_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that unset; it then gets a temporary folder that lasts as long as
    the Python process.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(checkpoint_dir or _get_temp_dir().name)
    return sc.getCheckpointDir()


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="rimcast-", ignore_cleanup_errors=True)


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared directory."""
    resolved_dir = output_dir or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
    log.info("Writing to %s", resolved_dir)
    return resolved_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    # A checkpoint inherits its plan's size estimate, which every join squares. In iterative jobs, just multiplying
    # these numbers soon takes minutes, so discard the estimate once it is too large to be meaningful.
    size_estimate = (
        checkpointed_df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    )
    return (
        pin_partitions(checkpointed_df)
        if len(str(size_estimate)) > _MAX_ESTIMATE_DIGITS
        else checkpointed_df
    )


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Freeze the physical plan of ``rows`` without persisting the data, so every action sees the same partitions.

    Otherwise Spark recomputes file splits for each action, based on the number of cores available at the time.
    """
    spark = rows.sparkSession
    internal_rdd = rows._jdf.queryExecution().toRdd()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            internal_rdd, rows._jdf.schema(), False
        ),
        spark,
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration for actions run inside the ``with`` block."""
    original_conf = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def force_skew_join_optimization(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily force AQE to split skewed join partitions, even if the next operator reuses the join's shuffle.

    That operator then needs an extra shuffle, but only if the data is actually skewed. A task that runs both operators
    uses more memory than one that only joins, so the skew thresholds are lower than Spark's defaults.
    """
    return configured(spark, _SKEW_JOIN_CONFIG)


def broadcast_summary(
    summary_df: DataFrame, max_rows: int = MAX_SUMMARY_ROWS
) -> DataFrame:
    """Prepare a summary with narrow rows, such as one row per season, for joining to a large table.

    A summary of up to ``max_rows`` rows is collected eagerly and broadcast, to avoid shuffling the large side on a
    low-cardinality key. A larger one is checkpointed, which lets Spark split skewed partitions in a shuffle join.
    """
    head = summary_df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return materialize(summary_df)
    return F.broadcast(summary_df.sparkSession.createDataFrame(head, summary_df.schema))


def broadcast_keys(keys: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to ``keys`` if ``n_rows``, an upper bound on its row count, is within the limit.

    Spark cannot estimate the size of a checkpoint, and would shuffle an entire stored table to join a few keys.
    """
    return F.broadcast(keys) if fits_broadcast(n_rows) else keys


def fits_broadcast(n_keys: int) -> bool:
    return n_keys <= MAX_BROADCAST_KEYS


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small scan to parallelize parsing across all cores. No-op if it has enough partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() <= parallelism // 4
        else df
    )


def run_concurrently(
    actions: Iterable[Callable[[], T]], max_workers: int = 6
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
