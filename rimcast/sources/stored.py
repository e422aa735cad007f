"""Parquet tables that persist between job runs.

Spark commits a write only after all its tasks have succeeded, so a lost executor never leaves partial
output. A partitioned table also tolerates an interruption during the commit; see ``manifest``. Each table supports one
writer at a time. A table neither reads nor modifies a folder whose columns or partitioning differ from its own.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.operators.relational import (
    isin_null_safe,
    apply_bloom_filter,
    union_by_name,
)
from rimcast.runtime import fits_broadcast
from rimcast.schemas import to_ddl
from rimcast.sources import folders
from rimcast.sources.manifest import (
    COMMIT_COLUMN,
    EMPTY_PARTITION_VALUE,
    Layer,
    Manifest,
    generate_commit_name,
    is_in_layers,
)


@dataclass(frozen=True)
class StoredTable:
    """A folder of Parquet files with a declared schema. Reads as empty until the first write."""

    spark: SparkSession
    path: str
    columns: dict[str, str]

    @classmethod
    def write(cls, df: DataFrame, path: str) -> DataFrame:
        """Write ``df`` to ``path``, overwriting any existing table, and read it back."""
        table = cls(df.sparkSession, path, dict(df.dtypes))
        table.overwrite(df)
        return table.read()

    def exists(self) -> bool:
        self._check_folder()
        return folders.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return self._no_rows()
        return self.spark.read.schema(to_ddl(self.columns)).parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Write to a staging folder and swap it in, so that a failure leaves the previous version intact."""
        self._check_folder()
        with folders.drafting(self.spark, self.path) as staging_path:
            self._create(df, staging_path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` non-atomically. An interruption can leave a partial write, so a rerun must add the missing rows."""
        self._check_folder()
        self._conform(df).write.parquet(self.path, mode="append")

    def start_from(self, df: DataFrame) -> None:
        """Atomically create the table from ``df``. Does nothing if the table already exists."""
        if not self.exists():
            self.overwrite(df)

    def _layout(self) -> folders.ParquetLayout:
        return folders.ParquetLayout(frozenset(self.columns))

    def _check_folder(self) -> None:
        """Recover an interrupted overwrite, which would look like an empty table, and validate the folder's layout."""
        folders.recover_interrupted_swap(self.spark, self.path)
        if (
            actual_layout := folders.read_parquet_layout(self.spark, self.path)
        ) not in (None, self._layout()):
            raise folders.FolderInUse(
                f"{self.path} holds another table: {actual_layout} instead of {self._layout()}"
            )

    def _no_rows(self) -> DataFrame:
        return self._conform(self.spark.range(0).filter(F.lit(False)))

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select and cast exactly the declared columns, filling those missing from ``df`` with nulls."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {sql_type}) AS {name}"
                for name, sql_type in self.columns.items()
            )
        )

    def _create(self, df: DataFrame, path: str) -> None:
        self._conform(df).write.parquet(path)


@dataclass(frozen=True)
class PartitionedTable(StoredTable):
    """A stored table partitioned by the string column ``by``.

    An update writes only to the affected partitions and commits atomically across all of them.
    """

    by: str = "season"
    rebalances: bool = True

    def without_shuffle(self) -> "PartitionedTable":
        """Return this table with rebalancing disabled. Each task writes a file to every partition it has rows for."""
        return replace(self, rebalances=False)

    def manifest(self) -> Manifest:
        self._check_folder()
        return Manifest.of(self.spark, self.path)

    def exists(self) -> bool:
        return self.manifest().number > 0

    def read(self, after_commit: int = 0) -> DataFrame:
        """Read all rows, or only those added after the manifest numbered ``after_commit``."""
        if not (manifest := self.manifest()).layers:
            return self._no_rows()
        commit_number = F.substring_index(COMMIT_COLUMN, "-", 1).cast("long")
        return (
            manifest.read(self.columns, self.by)
            .filter(commit_number > after_commit)
            .drop(COMMIT_COLUMN)
        )

    def read_partitions(self, values: Collection[str | None]) -> DataFrame:
        return self.read().filter(isin_null_safe(self.by, values))

    def partitions_of(self, df: DataFrame) -> Counter[str | None]:
        """Count the rows of ``df`` per partition. Collects only one count per partition folder."""
        return Counter(dict(df.groupBy(self.by).count().collect()))

    def replace_partitions(
        self, df: DataFrame, emptied: Collection[str | None] = ()
    ) -> None:
        """Overwrite every partition present in ``df`` and truncate those listed in ``emptied``.

        ``df`` may be derived from this table.
        """
        manifest = self.manifest()
        retained_layers = {
            layer: size
            for layer, size in manifest.layers.items()
            if layer.partition not in emptied
        }
        manifest.commit(
            self._write(df, self.path, manifest.number + 1),
            retained_layers,
            replacing=True,
        )

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``updates``, replacing existing rows with the same ``keys``. The keys must determine the partition.

        ``updates`` is read more than once, so it should be cached or checkpointed. Retained rows are
        rewritten by the tasks that read them.
        """
        partition_counts = self.partitions_of(updates)
        if not partition_counts:
            return
        existing = self.read_partitions(partition_counts)
        update_keys = updates.select(*keys).distinct()
        if fits_broadcast(partition_counts.total()) or fits_broadcast(
            update_keys.count()
        ):
            retained_dfs = [
                existing.join(F.broadcast(update_keys), list(keys), "left_anti")
            ]
        else:
            candidates, unmatched = (
                apply_bloom_filter(existing, updates, keys, how)
                for how in ("left_semi", "left_anti")
            )
            retained_dfs = [
                unmatched,
                candidates.join(update_keys, list(keys), "left_anti").hint(
                    "rebalance", self.by
                ),
            ]
        self.without_shuffle().replace_partitions(
            union_by_name([*retained_dfs, updates.hint("rebalance", self.by)])
        )

    def append(self, df: DataFrame, mark: int | None = None) -> None:
        """Append ``df``. Any ``mark`` is recorded in the same manifest, so a rerun can tell whether the append committed."""
        self.prepare_append(df, mark)()

    def prepare_append(
        self, df: DataFrame, mark: int | None = None
    ) -> Callable[[], None]:
        """Stage ``df`` without exposing it to readers, and return a lightweight callback that commits the append."""
        manifest = self.manifest()
        return partial(
            manifest.commit,
            self._write(df, self.path, manifest.number + 1),
            manifest.layers,
            mark=mark,
        )

    def rewrite(
        self, layers: Collection[Layer], merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace ``layers`` with their merged rows. These reuse the last commit number, so they do not read as newer."""
        manifest = self.manifest()
        df = (
            manifest.read(self.columns, self.by)
            .filter(is_in_layers(self.by, layers))
            .drop(COMMIT_COLUMN)
        )
        retained_layers = {
            layer: manifest.layers[layer]
            for layer in manifest.layers.keys() - set(layers)
        }
        manifest.commit(
            self._write(merge(df), self.path, manifest.number), retained_layers
        )

    def _layout(self) -> folders.ParquetLayout:
        return folders.ParquetLayout(
            frozenset(self.columns) - {self.by}, (self.by, COMMIT_COLUMN)
        )

    def _create(self, df: DataFrame, path: str) -> None:
        Manifest(self.spark, path).commit(self._write(df, path, 1), {})

    def _write(self, df: DataFrame, path: str, commit_number: int) -> str:
        """Write data files that are not yet visible to readers, and return their commit name."""
        commit_name = generate_commit_name(commit_number)
        partition_value = F.expr(
            f"IF({self.by} = '', '{EMPTY_PARTITION_VALUE}', {self.by})"
        )
        output_df = self._conform(df).withColumn(self.by, partition_value)
        if self.rebalances:
            # Rebalancing writes one file for a small partition and splits a large one across as many as needed.
            output_df = output_df.hint("rebalance", self.by)
        output_df.withColumn(COMMIT_COLUMN, F.lit(commit_name)).write.partitionBy(
            self.by, COMMIT_COLUMN
        ).parquet(path, mode="append")
        return commit_name
