"""Storage of a tokenized corpus as flat binary files that a training loop can memory-map.

Each part consists of four files of little-endian integers:

- ``<name>.tokens``: the concatenated unsigned token ids of its documents, in 16 bits if the vocabulary fits;
- ``<name>.offsets``: unsigned 64-bit token offsets into that file, one per document and one for the end;
- ``<name>.doc_ids``: signed 64-bit ids, one per document;
- ``<name>.no_ids``: unsigned 64-bit indices of the documents with a null id, which is stored as 0 in ``doc_ids``.

The manifest lists the parts with ``first_token``, the prefix sum of the preceding token counts. Tasks write
independently, and adding that base to an offset gives the position in the whole corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from rimcast.llm import files
from rimcast.llm.batches import iter_chunks, materialize_in_chunks
from rimcast.llm.columns import text_or_empty
from rimcast.llm.tokenization import Encoder, default_tokenizer_path
from rimcast.operators.numbering import with_running_total
from rimcast.sources import folders

TEXT_BYTES_PER_PART = 256 << 20

_TOKENS_PER_BATCH = 1 << 19
_PARTS_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "id_type": pa.string(),
        "n_docs": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_WRITTEN_PARTS_SCHEMA = _PARTS_SCHEMA.append(pa.field("stretch", pa.string()))
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class TokenPart:
    """A memory-mapped part, where ``part[n]`` returns the token ids of the document at index ``n``.

    On storage that does not support memory mapping, the part is read into memory instead.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray
    no_ids: np.ndarray

    @classmethod
    def open(cls, folder: str, name: str, id_type: str) -> "TokenPart":
        def load_array(suffix: str, dtype: str) -> np.ndarray:
            with files.open_random_access(f"{folder}/{name}.{suffix}") as file:
                return np.frombuffer(file.read_buffer(), dtype)

        id_arrays = load_array("doc_ids", "<i8"), load_array("no_ids", "<u8")
        return cls(
            load_array("tokens", id_type), load_array("offsets", "<u8"), *id_arrays
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, number: int) -> np.ndarray:
        return self.tokens[self.offsets[number] : self.offsets[number + 1]]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    keep_order: bool = False,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them to a new folder, in ascending ``doc_id`` order.

    Every row becomes one document: the token ids of its untruncated text, followed by ``eos_id``. No other special
    token is added. Null text is treated as empty. Rows with duplicate ids are all kept, ordered by the first 64
    characters of their text and then by its hash, and null ids sort last. Other columns are ignored, and an empty
    table produces a folder with no parts.

    With ``keep_order`` there is no shuffle. Rows stay in source file order, or in partition order if they were not
    read from files, so a stored data mix keeps its training order.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    id_type = (
        "<u2"
        if max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    output_dir = files.create_output_dir(spark, folder)
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for split_key, split_batches in groupby(
            _rebatch_by_file_split(batches),
            key=lambda batch: batch["stretch"][0].as_py(),
        ):
            name = files.task_attempt_filename()
            n_docs, n_tokens = _write_part(
                f"{output_dir}/{name}", split_batches, encoder, eos_id, id_type
            )
            yield pa.record_batch(
                [[name], [id_type], [n_docs], [n_tokens], [split_key]],
                schema=_WRITTEN_PARTS_SCHEMA,
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    ordered = (
        texts.withColumn("stretch", _file_split_key())
        if keep_order
        else _sort_by_doc_id(texts)
    )
    written = materialize_in_chunks(
        ordered.mapInArrow(write_parts, from_arrow_schema(_WRITTEN_PARTS_SCHEMA))
    )
    parts = with_running_total(written, ["stretch", "name"], "n_tokens", "end")
    parts.selectExpr(
        *_PARTS_SCHEMA.names, "end - n_tokens AS first_token"
    ).write.parquet(files.manifest_path(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, its ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, regardless of the width used in the files.
    """
    input_dir = folders.qualify_path(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            yield from _iter_document_batches(
                TokenPart.open(input_dir, entry["name"], entry["id_type"]),
                entry["first_token"],
            )

    manifest = spark.read.parquet(files.manifest_path(folder))
    return manifest.repartitionByRange(max(manifest.count(), 1), "name").mapInArrow(
        read_parts, from_arrow_schema(_DOCUMENTS_SCHEMA)
    )


def _sort_by_doc_id(texts: DataFrame) -> DataFrame:
    (total_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    n_parts = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        total_bytes // TEXT_BYTES_PER_PART + 1,
    )
    # Short sort keys spread a skewed id across parts. Identical rows are interchangeable, so split by source partition.
    sort_keys = [F.asc_nulls_last("doc_id"), F.substring("text", 1, 64), "text_hash"]
    keyed = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    ordered = keyed.repartitionByRange(
        n_parts, *sort_keys, "origin"
    ).sortWithinPartitions(*sort_keys)
    return ordered.select("doc_id", "text", F.lit("").alias("stretch"))


def _file_split_key() -> Column:
    """Build a key for the row's input file split. Keys sort by file, with longer file numbers last, then by offset."""
    file = F.input_file_name()
    return F.format_string(
        "%09d %s %019d", F.length(file), file, F.input_file_block_start()
    )


def _rebatch_by_file_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches):
        ends = pc.run_end_encode(batch["stretch"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *ends]))


def _write_part(
    path_prefix: str,
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    eos_id: int,
    id_type: str,
) -> tuple[int, int]:
    n_docs = n_tokens = 0
    with (
        files.create(f"{path_prefix}.tokens") as tokens_file,
        files.create(f"{path_prefix}.offsets") as offsets_file,
        files.create(f"{path_prefix}.doc_ids") as doc_ids_file,
        files.create(f"{path_prefix}.no_ids") as no_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            token_ids, offsets = encoder.encode(batch["text"])
            tokens_file.write(np.insert(token_ids.astype(id_type), offsets[1:], eos_id))
            offsets_file.write(
                (n_tokens + offsets + np.arange(len(offsets)))[1:].astype("<u8")
            )
            doc_ids_file.write(batch["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            no_ids_file.write(
                (
                    n_docs + pc.indices_nonzero(batch["doc_id"].is_null()).to_numpy()
                ).astype("<u8")
            )
            n_docs, n_tokens = n_docs + len(batch), n_tokens + len(token_ids) + len(
                batch
            )
    return n_docs, n_tokens


def _iter_document_batches(
    part: TokenPart, first_token: int
) -> Iterator[pa.RecordBatch]:
    offsets = part.offsets.astype(np.int64)
    doc_ids = pa.array(part.doc_ids, mask=np.isin(np.arange(len(part)), part.no_ids))
    batch_starts = np.flatnonzero(
        np.diff(offsets[1:] // _TOKENS_PER_BATCH, prepend=-1)
    ).tolist()
    for start, end in pairwise([*batch_starts, len(part)]):
        batch_offsets = offsets[start : end + 1]
        buffers = (4 * (batch_offsets - batch_offsets[0])).astype(
            np.int32
        ), part.tokens[batch_offsets[0] : batch_offsets[-1]].astype("<u4")
        token_ids = pa.Array.from_buffers(
            pa.binary(), end - start, [None, *map(pa.py_buffer, buffers)]
        )
        yield pa.record_batch(
            [
                doc_ids[start:end],
                first_token + batch_offsets[:-1],
                np.diff(batch_offsets),
                token_ids,
            ],
            schema=_DOCUMENTS_SCHEMA,
        )
