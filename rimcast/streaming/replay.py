"""Backfill a streaming job from a stored table's history, so that it can then continue with live files."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.schemas import Table
from rimcast.settings import StreamSettings
from rimcast.sources import folders
from rimcast.streaming.jobs import StreamJob, read_landing_stream

MIN_DELIVERIES = 3


@dataclass(frozen=True)
class Replay:
    """Publishes ``history`` to ``<folder>/landing`` in several deliveries, ordered by a numeric SQL expression.

    The job runs once per delivery, and each run resumes from the checkpoint in ``<folder>/progress``.
    Replaying into the same folder again only processes files that have landed since the last run.
    """

    history: DataFrame
    table: Table
    order: str
    folder: str
    settings: StreamSettings = StreamSettings()

    def through(
        self, job_factory: Callable[[DataFrame], StreamJob], strict_order: bool = False
    ) -> DataFrame:
        """Run the job over the history and return its output table.

        Files within a delivery are unordered, so ``strict_order`` splits the history into
        enough deliveries for each to fit in a single micro-batch.
        """
        spark = self.history.sparkSession
        pending_dir = f"{self.folder}/waiting"
        landing_dir = f"{self.folder}/landing"
        if not folders.exists(spark, pending_dir):
            with folders.drafting(spark, pending_dir) as staging_path:
                partitioned_df = (
                    self._in_single_batches()
                    if strict_order
                    else self._in_equal_shares()
                )
                partitioned_df.write.partitionBy("part").parquet(staging_path)
        folders.make_folder(spark, landing_dir)
        job = job_factory(
            read_landing_stream(
                spark, landing_dir, self.table, self.settings.files_per_batch
            )
        )
        part_ids = sorted(
            int(name.removeprefix("part="))
            for name in folders.list_names(spark, pending_dir)
            if "=" in name
        )
        # Process files landed by an interrupted run before publishing the next delivery.
        if folders.list_names(spark, landing_dir):
            job.start(f"{self.folder}/progress").awaitTermination()
        for part_id in part_ids:
            folders.publish(
                spark,
                f"{pending_dir}/part={part_id}",
                f"{landing_dir}/history-{part_id}",
            )
            job.start(f"{self.folder}/progress").awaitTermination()
        return job.read()

    def _in_equal_shares(self) -> DataFrame:
        with_sort_key = self.history.withColumn(
            "place", F.expr(self.order).cast("double")
        )
        probabilities = [
            part_id / MIN_DELIVERIES for part_id in range(1, MIN_DELIVERIES)
        ]
        above_quantile_flags = [
            (F.col("place") > quantile).cast("int")
            for quantile in with_sort_key.approxQuantile("place", probabilities, 0.01)
        ]
        return with_sort_key.withColumn("part", sum(above_quantile_flags, F.lit(0)))

    def _in_single_batches(self) -> DataFrame:
        num_files = max(
            math.ceil(self.history.count() / self.settings.rows_per_file),
            MIN_DELIVERIES,
        )
        files_per_part = min(num_files // MIN_DELIVERIES, self.settings.files_per_batch)
        range_partitioned_df = self.history.repartitionByRange(
            num_files, F.expr(self.order)
        )
        return range_partitioned_df.withColumn(
            "part", F.floor(F.spark_partition_id() / files_per_part)
        )
