"""Merge-on-read tables that append each batch as delta files, so write cost is proportional to batch size."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from rimcast.sources.manifest import Layer
from rimcast.sources.stored import PartitionedTable

# Compact a delta once its size plus that of all newer deltas reaches this multiple of its own size.
COMPACTION_SIZE_RATIO = 4


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table whose contents are the result of applying ``merge`` to all appended rows.

    ``merge`` must preserve the schema and give the same result on partially merged input, as a per-key minimum,
    union or sum does. ``folder`` is the expression that derives a row's partition from its key.
    """

    deltas: PartitionedTable
    folder: Column
    merge: Callable[[DataFrame], DataFrame]

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        columns: dict[str, str],
        partition_expr: Column,
        merge: Callable[[DataFrame], DataFrame],
    ) -> "LayeredTable":
        return cls(
            PartitionedTable(spark, path, columns | {"folder": "string"}, by="folder"),
            partition_expr,
            merge,
        )

    def read(self) -> DataFrame:
        return self.merge(self.deltas.read().drop("folder"))

    def near(self, df: DataFrame) -> DataFrame:
        """Read the unmerged rows from only the partitions that the rows of ``df`` map to."""
        return self.deltas.read_partitions(
            self.deltas.partitions_of(self._filed(df))
        ).drop("folder")

    def add(self, df: DataFrame, mark: int | None = None, compact: bool = True) -> None:
        """Merge the rows of ``df`` and append them in one commit. Existing rows are read only for compaction."""
        self.deltas.append(self._filed(self.merge(df)), mark)
        if compact:
            self.compact()

    def compact(self) -> None:
        """Merge the deltas that have reached the compaction size ratio. Query results are unchanged.

        Both the number of deltas per partition and the number of rewrites per row stay logarithmic.
        """
        if layers_to_compact := select_layers_to_compact(self.deltas.manifest().layers):
            self.deltas.rewrite(
                layers_to_compact, lambda df: self._filed(self.merge(df.drop("folder")))
            )

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("folder", self.folder.cast("string"))


def select_layers_to_compact(sizes: Mapping[Layer, int]) -> list[Layer]:
    """Return each partition's oldest layer that meets ``COMPACTION_SIZE_RATIO``, along with all newer layers."""
    layers_by_partition = defaultdict(list)
    layers_to_compact = []
    for layer in sorted(sizes, key=lambda x: x.commit):
        layers_by_partition[layer.partition].append(layer)
    for layers in layers_by_partition.values():
        while layers and COMPACTION_SIZE_RATIO * sizes[layers[0]] > sum(
            sizes[layer] for layer in layers
        ):
            layers = layers[1:]
        layers_to_compact += layers
    return layers_to_compact
