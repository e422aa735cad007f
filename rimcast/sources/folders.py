"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import SparkSession


class FolderInUse(ValueError):
    """Raised when an output directory contains another job's table or was written with different settings."""


class ParquetLayout(NamedTuple):
    """A Parquet table's data columns (``in_files``) and partition columns (``in_folders``)."""

    in_files: frozenset[str]
    in_folders: tuple[str, ...] = ()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, location: str) -> list[str]:
    fs, path = _resolve_path(spark, location)
    return [status.getPath().getName() for status in fs.listStatus(path)]


def list_nested_partitions(spark: SparkSession, location: str) -> list[str]:
    """List a table's second-level partition directories as relative paths, such as ``a=1/b=2``."""
    partitions = [name for name in list_names(spark, location) if "=" in name]
    return [
        f"{name}/{child}"
        for name in partitions
        for child in list_names(spark, f"{location}/{name}")
        if "=" in child
    ]


def size(spark: SparkSession, location: str) -> int:
    fs, path = _resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve_path(spark, location)
    with closing(fs.open(path)) as file:
        return file.readAllBytes().decode()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file atomically. The destination must not exist."""
    staging_path = f"{location}.draft-{uuid.uuid4().hex}"
    fs, path = _resolve_path(spark, staging_path)
    with closing(fs.create(path)) as file:
        file.write(text.encode())
    publish(spark, staging_path, location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, which resolves identically on every executor."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_path(spark, location)
    fs.mkdirs(path)


def publish(spark: SparkSession, draft: str, location: str) -> None:
    """Rename a staged file or directory to its final path, which must not exist."""
    fs, path = _resolve_path(spark, location)
    if fs.exists(path) or not fs.rename(_resolve_path(spark, draft)[1], path):
        raise OSError(f"Could not publish {draft} as {location}")


@contextmanager
def drafting(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging path next to ``location``, and publish it only if the write succeeds.

    Nothing is deleted: existing output at ``location`` is moved to the sibling ``_replaced`` directory.
    """
    parent, name = posixpath.split(location.rstrip("/"))
    version = uuid.uuid4().hex
    staging_path = posixpath.join(parent, f"{name}.draft-{version}")
    backup_dir = posixpath.join(parent, "_replaced")
    yield staging_path
    if exists(spark, location):
        make_folder(spark, backup_dir)
        publish(spark, location, f"{backup_dir}/{name}.{version}")
    publish(spark, staging_path, location)


def recover_interrupted_swap(spark: SparkSession, location: str) -> None:
    """Publish the staged output of a run that was interrupted right after backing up the previous version.

    The backup is made only after staging finishes, so a backup with the same version id proves the output is complete.
    """
    parent, name = posixpath.split(location.rstrip("/"))
    if exists(spark, location) or not exists(
        spark, backup_dir := posixpath.join(parent, "_replaced")
    ):
        return
    for sibling in list_names(spark, parent):
        stem, _, version = sibling.rpartition(".draft-")
        if stem == name and exists(spark, f"{backup_dir}/{name}.{version}"):
            publish(spark, posixpath.join(parent, sibling), location)


def record_or_verify_settings(
    spark: SparkSession, folder: str, *settings: object
) -> None:
    """Record the settings that a directory's persisted results depend on, or raise if different ones are recorded."""
    settings_path = f"{folder}/_settings.txt"
    expected = "".join(f"{setting!r}\n" for setting in settings)
    if not exists(spark, settings_path):
        write_text_atomically(spark, settings_path, expected)
    if (recorded := read_text(spark, settings_path)) != expected:
        raise FolderInUse(
            f"Use a new output folder: {folder} was made with other settings:\n{recorded}"
        )


def read_parquet_layout(spark: SparkSession, location: str) -> ParquetLayout | None:
    """Infer a table's layout from one file's footer and partition path. Return None if it has no files."""
    fs, root = _resolve_path(spark, location)
    parquet = spark._jvm.org.apache.parquet.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def iter_layouts(
        path, partition_columns: tuple[str, ...]
    ) -> Iterator[ParquetLayout]:
        for status in fs.listStatus(path):
            column, separator, _ = status.getPath().getName().partition("=")
            if column.startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from iter_layouts(
                    status.getPath(),
                    (*partition_columns, column) if separator else partition_columns,
                )
            else:
                file = parquet.util.HadoopInputFile.fromStatus(status, hadoop_conf)
                with closing(parquet.ParquetFileReader.open(file)) as reader:
                    fields = reader.getFileMetaData().getSchema().getFields()
                yield ParquetLayout(
                    frozenset(field.getName().lower() for field in fields.toArray()),
                    partition_columns,
                )

    return next(iter_layouts(root, ()), None) if fs.exists(root) else None


def _resolve_path(spark: SparkSession, location: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession):
    """Return Hadoop's Path class and configuration, cached as a JVM lookup takes one round trip per name segment."""
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()
