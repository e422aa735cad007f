"""Manifests that track which files make up a partitioned table.

Each write goes to its own subfolders, ``<partition>/commit=<name>``, and becomes visible only once a new manifest
lists it. Publishing the manifest is the only step that changes the table, so a commit is atomic across all affected
partitions even if the job is interrupted. Unreferenced files are then moved to ``_replaced`` next to the table,
so the folder can also be read correctly as plain Parquet. Nothing is deleted.
"""

import json
import posixpath
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimcast.schemas import to_ddl
from rimcast.sources import folders

COMMIT_COLUMN = "commit"

# Spark writes empty strings to the null partition, so they need a sentinel value.
EMPTY_PARTITION_VALUE = "__EMPTY__"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Layer(NamedTuple):
    """The files written to one partition by one commit."""

    partition: str | None
    commit: str


def generate_commit_name(version: int) -> str:
    """Return a commit name that sorts by version and cannot collide with one from an interrupted attempt."""
    return f"{version:010d}-{uuid.uuid4().hex[:12]}"


def is_in_layers(partition_column: str, layers: Iterable[Layer]) -> Column:
    layer_keys = [
        commit if value is None else f"{commit}/{value}" for value, commit in layers
    ]
    return F.concat_ws("/", COMMIT_COLUMN, partition_column).isin(layer_keys)


@dataclass(frozen=True)
class Manifest:
    """A table snapshot at version ``number``: its ``layers`` with their byte sizes, and a writer-defined ``mark``."""

    spark: SparkSession
    path: str
    number: int = 0
    layers: Mapping[Layer, int] = field(default_factory=dict)
    mark: int = 0

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load the latest manifest of the table at ``path``, or return an empty one if none exists."""
        empty = cls(spark, path)
        if not (version := empty._latest()):
            return empty
        metadata = json.loads(folders.read_text(spark, empty._file(version)))
        return cls(
            spark,
            path,
            version,
            {Layer(*layer): size for *layer, size in metadata["layers"]},
            metadata["mark"],
        )

    def read(self, columns: dict[str, str], partition_column: str) -> DataFrame:
        """Read the manifest's layers, including the ``commit`` column. Files in other layers are never opened."""
        raw_rows = self.spark.read.schema(
            to_ddl(columns | {COMMIT_COLUMN: "string"})
        ).parquet(self.path)
        if self._latest() != self.number:
            return Manifest.of(self.spark, self.path).read(columns, partition_column)
        rows = raw_rows.withColumn(
            partition_column,
            F.expr(
                f"IF({partition_column} = '{EMPTY_PARTITION_VALUE}', '', {partition_column})"
            ),
        ).select(*columns, COMMIT_COLUMN)
        return rows.filter(is_in_layers(partition_column, self.layers))

    def commit(
        self,
        commit_name: str,
        retained_layers: Mapping[Layer, int],
        replacing: bool = False,
        mark: int | None = None,
    ) -> None:
        """Publish a new version made up of ``retained_layers`` and the layers written under ``commit_name``.

        With ``replacing``, each partition that was written to is overwritten. Fails without changing the table if
        another writer has committed since this manifest was read.
        """
        layer_paths = {}
        for relative_path in folders.list_nested_partitions(self.spark, self.path):
            value, commit = (
                unquote(segment.partition("=")[2])
                for segment in relative_path.split("/")
            )
            layer_paths[
                Layer(
                    {_NULL_PARTITION_VALUE: None, EMPTY_PARTITION_VALUE: ""}.get(
                        value, value
                    ),
                    commit,
                )
            ] = relative_path
        new_layers = {
            layer: folders.size(self.spark, f"{self.path}/{layer_paths[layer]}")
            for layer in layer_paths
            if layer.commit == commit_name
        }
        replaced_partitions = {layer.partition for layer in new_layers if replacing}
        retained_layers = {
            layer: size
            for layer, size in retained_layers.items()
            if layer.partition not in replaced_partitions
        }
        mark = self.mark if mark is None else mark
        next_manifest = replace(
            self,
            number=self.number + 1,
            layers={**retained_layers, **new_layers},
            mark=mark,
        )
        if self._latest() != self.number:
            raise folders.FolderInUse(f"Another writer has changed {self.path}")
        next_manifest._publish()
        unreferenced_paths = [
            relative_path
            for layer, relative_path in layer_paths.items()
            if layer not in next_manifest.layers
        ]
        self._set_aside(
            [
                *unreferenced_paths,
                *(f"_manifests/{version}.json" for version in self._numbers()[:-1]),
            ],
            commit_name,
        )

    def _publish(self) -> None:
        layers = [[*layer, size] for layer, size in self.layers.items()]
        folders.write_text_atomically(
            self.spark,
            self._file(self.number),
            json.dumps({"mark": self.mark, "layers": layers}),
        )

    def _set_aside(self, relative_paths: list[str], commit_name: str) -> None:
        parent, table_name = posixpath.split(self.path.rstrip("/"))
        for relative_path in relative_paths:
            archive_path = posixpath.join(
                parent, "_replaced", f"{table_name}.{commit_name}", relative_path
            )
            folders.make_folder(self.spark, posixpath.dirname(archive_path))
            folders.publish(self.spark, f"{self.path}/{relative_path}", archive_path)

    def _numbers(self) -> list[int]:
        folder = f"{self.path}/_manifests"
        names = (
            folders.list_names(self.spark, folder)
            if folders.exists(self.spark, folder)
            else []
        )
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def _latest(self) -> int:
        return max(self._numbers(), default=0)

    def _file(self, version: int) -> str:
        return f"{self.path}/_manifests/{version}.json"
