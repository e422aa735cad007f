"""Direct file I/O from Spark tasks, on any file system that PyArrow supports.

Each task attempt writes to unique file names. A directory's manifest lists only the files from attempts
that Spark accepted, so failed or retried tasks cannot corrupt or duplicate the output.
"""

import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from rimcast.sources import folders


def manifest_path(directory: str) -> str:
    return f"{directory}/manifest.parquet"


def create_output_dir(spark: SparkSession, directory: str) -> str:
    """Create an output directory and return its fully qualified path. Completed output is never overwritten."""
    if folders.exists(spark, manifest_path(directory)):
        raise FileExistsError(f"{directory} already holds a result")
    folders.make_folder(spark, directory)
    return folders.qualify_path(spark, directory)


def task_attempt_filename() -> str:
    """Return a file name that is unique to the current task attempt and sorts by partition ID."""
    return f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}"


def create(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping for local paths and range requests otherwise."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(uri).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    # Map Hadoop's s3a scheme to PyArrow's s3.
    return fs.FileSystem.from_uri(
        uri.replace("s3a:", "s3:", 1) if scheme == "s3a" else uri
    )
