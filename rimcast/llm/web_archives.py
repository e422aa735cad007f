"""Read and write WACZ web archives: ZIP packages of WARC members, stored without recompression, and their indexes.

Packages are read without being extracted. One task per package parses its ZIP directory and streams its indexes
into a DataFrame. That index can be filtered like any other DataFrame. The remaining records are partitioned
evenly and fetched by byte range, so many tasks can read one large package in parallel.
"""

import hashlib
import json
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rimcast.llm import files, warc, zip_directory
from rimcast.llm.columns import text_or_empty
from rimcast.llm.joins import join_by_digest
from rimcast.llm.zip_directory import CorruptArchiveError
from rimcast.runtime import materialize
from rimcast.sources import folders

RECORDS_PER_PACKAGE = 100_000
BYTES_PER_TASK = 128 << 20

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_PAGES_MEMBER = "pages/pages.jsonl"
_BATCH_BYTES = 8 << 20
_MAX_GAP_BYTES = 64 << 10
_INDEX_BATCH_ROWS = 10_000

_PACKAGES_SCHEMA = pa.schema({"name": pa.string(), "n_records": pa.int64()})
_LOCATION_FIELDS = {"package": pa.string(), "offset": pa.int64()}
_INDEX_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | {
        "length": pa.int64(),
        "url": pa.string(),
        "mime": pa.string(),
        "error": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | dict.fromkeys(("record_id", "record_type", "url", "date"), pa.string())
    | dict.fromkeys(("page_id", "refers_to", "payload_bytes"), pa.int64())
    | {"payload_digest": pa.string(), "payload": pa.binary(), "error": pa.string()}
)


def write_packages(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    records_per_package: int = RECORDS_PER_PACKAGE,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), captured at ``date``, to a new folder.

    The payload is the UTF-8 encoded HTML, with no size limit, or empty if the HTML is null. Payloads are deduplicated:
    the page with the smallest id becomes a response record, and the others become revisit records that refer to it.
    All rows with that id are responses. Null ids sort last, and a null URL becomes ``about:blank``.
    Other columns are ignored, and an empty input produces a folder with no packages.
    """
    output_dir = files.create_output_dir(pages.sparkSession, folder)
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    first_page = F.min(
        F.when(F.isnotnull("page_id"), F.struct("page_id", "url"))
    ).alias("original")
    originals = (
        payloads.groupBy("content")
        .agg(first_page, F.count("*").alias("copies"))
        .where("copies > 1")
    )
    records = join_by_digest(
        payloads, originals.drop("copies"), "content", "page_id"
    ).selectExpr(
        "page_id",
        "url",
        "payload",
        "nullif(original.page_id, page_id) AS refers_to",
        "original.url AS original_url",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = _iter_rows(batches)
        for page in page_iter:
            name = f"{files.task_attempt_filename()}.wacz"
            package_pages = chain([page], islice(page_iter, records_per_package - 1))
            yield pa.record_batch(
                [[name], [_write_package(f"{output_dir}/{name}", package_pages, date)]],
                schema=_PACKAGES_SCHEMA,
            )

    records.mapInArrow(
        write_partition, from_arrow_schema(_PACKAGES_SCHEMA)
    ).write.parquet(files.manifest_path(folder))


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all indexed records from the packages in a folder; see ``read_index`` and ``fetch_records``."""
    return fetch_records(read_index(spark, folder))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per indexed record, with its ``url``, ``mime``, ``package``, byte ``offset`` and ``length``.

    Reads the packages in the folder's manifest or, if there is none, all ``.wacz`` and ``.zip`` files under the
    folder. A missing or corrupt package or index line produces a row with an ``error``, and the rest is still read.
    """
    if folders.exists(spark, files.manifest_path(folder)):
        package_path = F.concat(
            F.lit(f"{folders.qualify_path(spark, folder)}/"), "name"
        )
        packages = spark.read.parquet(files.manifest_path(folder)).select(
            package_path.alias("package")
        )
    else:
        reader = spark.read.format("binaryFile").options(
            pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
        )
        packages = reader.load(folder).select(F.col("path").alias("package"))

    def scan_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            row | entry
            for row in _iter_rows(batches)
            for entry in _read_index_entries(row["package"])
        )
        return (
            pa.RecordBatch.from_pylist(list(batch), _INDEX_SCHEMA)
            for batch in batched(entries, _INDEX_BATCH_ROWS)
        )

    return packages.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        scan_indexes, from_arrow_schema(_INDEX_SCHEMA)
    )


def fetch_records(index: DataFrame) -> DataFrame:
    """Fetch only the records referenced by the given ``read_index`` rows, using byte-range reads.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload, even for a revisit record,
    whose ``payload`` is null and whose ``refers_to`` is the ``page_id`` of its response. A corrupt record
    produces a row with only its location and an ``error``.
    """
    byte_ranges = materialize(index.select("package", "offset", "length", "error"))
    (total_bytes,) = byte_ranges.selectExpr("coalesce(sum(length), 0)").first()
    n_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_TASK,
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in _read_records(_iter_rows(batches)):
            buffer.append(record)
            buffered_bytes += 1024 + len(record.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORDS_SCHEMA)

    sorted_ranges = byte_ranges.repartitionByRange(
        n_partitions, "package", "offset"
    ).sortWithinPartitions("package", "offset")
    return sorted_ranges.mapInArrow(fetch_partition, from_arrow_schema(_RECORDS_SCHEMA))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _write_package(path: str, pages: Iterable[dict], date: str) -> int:
    """Stream the records into a package, add their index, and return the record count."""
    entries, size, checksum = [], 0, hashlib.sha256()
    with files.create(path) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(_WARC_MEMBER, "w", force_zip64=True) as member:
            for page in pages:
                record, fields = warc.encode_page(page, date)
                entries.append(
                    fields
                    | {
                        "filename": _file_name(_WARC_MEMBER),
                        "offset": size,
                        "length": len(record),
                    }
                )
                size += member.write(record)
                checksum.update(record)
        page_lines = [
            {"format": "json-pages-1.0", "id": "pages"},
            *({"url": entry["url"], "ts": date} for entry in entries),
        ]
        metadata_members = {
            _INDEX_MEMBER: "".join(
                sorted(warc.format_cdxj_line(entry, date) for entry in entries)
            ).encode(),
            _PAGES_MEMBER: "".join(
                f"{json.dumps(line)}\n" for line in page_lines
            ).encode(),
        }
        resources = [
            _build_resource_descriptor(_WARC_MEMBER, size, checksum.hexdigest())
        ]
        for name, content in metadata_members.items():
            package.writestr(name, content, zipfile.ZIP_DEFLATED)
            resources.append(
                _build_resource_descriptor(
                    name, len(content), hashlib.sha256(content).hexdigest()
                )
            )
        package_descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(package_descriptor))
    return len(entries)


def _build_resource_descriptor(member_path: str, size: int, sha256: str) -> dict:
    return {
        "name": _file_name(member_path),
        "path": member_path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _file_name(member_path: str) -> str:
    return member_path.partition("/")[2]


def _read_index_entries(package_path: str) -> Iterator[dict]:
    try:
        with files.open_random_access(package_path) as file:
            members = zip_directory.read_directory(file)
            archive_ranges = {
                _file_name(member.name): (
                    zip_directory.data_offset(file, member),
                    member.stored_size,
                )
                for member in members
                if member.name.startswith("archive/")
                and member.method == zip_directory.STORED
            }
            indexes = [
                member
                for member in members
                if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
            ]
            if not indexes:
                raise CorruptArchiveError("the package has no index")
            for index in indexes:
                chunks = zip_directory.stream_member(file, index)
                lines = _iter_lines(
                    zip_directory.inflate(chunks, warc.GZIP_WBITS)
                    if index.name.endswith(".gz")
                    else chunks
                )
                yield from (
                    _parse_index_entry(line, archive_ranges)
                    for line in lines
                    if line.strip() and line[:1] != b"!"
                )
    # Other read errors may be transient, so let them propagate for Spark to retry the task.
    except (ValueError, zlib.error, FileNotFoundError) as exc:
        yield {"error": str(exc)}


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _parse_index_entry(line: bytes, archive_ranges: dict[str, tuple[int, int]]) -> dict:
    """Parse a CDXJ line, converting its member-relative offset to an absolute offset in the package."""
    try:
        fields = json.loads(line.split(b" ", 2)[2])
        name = fields["filename"]
        offset = int(fields["offset"])
        length = int(fields["length"])
        url, mime = (
            pa.scalar(fields.get(key), pa.string()).as_py() for key in ("url", "mime")
        )
        start, size = archive_ranges.get(name, (0, 0))
    except (ValueError, LookupError, TypeError, OverflowError, RecursionError):
        return {"error": "unreadable index line"}
    if not 0 <= offset < offset + length <= size:
        return {
            "url": url,
            "error": f"the record lies in no uncompressed member {name!r}",
        }
    return {"offset": start + offset, "length": length, "url": url, "mime": mime}


def _read_records(entries: Iterable[dict]) -> Iterator[dict]:
    for (package_path, error), package_entries in groupby(
        entries, key=lambda entry: (entry["package"], entry["error"])
    ):
        if error:
            yield from package_entries
            continue
        with files.open_random_access(package_path) as file:
            for start, end, range_entries in _coalesce_ranges(package_entries):
                data = file.read_at(end - start, start)
                for entry in range_entries:
                    yield entry | _decode_record_or_error(
                        data[
                            entry["offset"]
                            - start : entry["offset"]
                            - start
                            + entry["length"]
                        ]
                    )


def _coalesce_ranges(entries: Iterable[dict]) -> Iterator[tuple[int, int, list[dict]]]:
    """Merge nearby byte ranges to make fewer, larger requests to remote storage."""
    start, end, range_entries = 0, 0, []
    for entry in entries:
        if range_entries and (
            entry["offset"] - end > _MAX_GAP_BYTES or end - start >= _BATCH_BYTES
        ):
            yield start, end, range_entries
            range_entries = []
        range_entries.append(entry)
        start = range_entries[0]["offset"]
        end = max(end, entry["offset"] + entry["length"])
    yield start, end, range_entries


def _decode_record_or_error(data: bytes) -> dict:
    try:
        return warc.decode_record(data)
    except (ValueError, zlib.error) as exc:
        return {"error": str(exc)}
