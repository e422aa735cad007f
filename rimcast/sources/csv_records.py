"""Read CSV records in parallel across file blocks, even when quoted fields contain line breaks.

A task that starts mid-file cannot tell whether it is inside a quoted field. Each block is therefore first summarized
for both starting states, and a prefix sum of the quote parities gives its actual starting state. Each task then merges
its lines locally, and only records that span block boundaries are shuffled. Files in which no line has an unclosed
quote skip these steps, since each line is a record.

A quote opens a quoted field only at the start of the field. Elsewhere, as in ``6'11"``, it is a literal character
and does not affect parity.
"""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rimcast.functions.delimited import has_unclosed_quote
from rimcast.runtime import pin_partitions
from rimcast.sources.tables import InvalidInputError

# (file path, byte offset of the block)
Block = tuple[str, int]

_BLOCK_FIELDS = {"file": pa.string(), "block": pa.int64()}
_BLOCK_SUMMARY_SCHEMA = pa.schema(
    _BLOCK_FIELDS
    | dict.fromkeys(("from_outside", "from_inside", "gets_outside"), pa.bool_())
)
_FRAGMENT_SCHEMA = pa.schema(
    _BLOCK_FIELDS | {"begun_in": pa.int64(), "text": pa.string()}
)


@dataclass(frozen=True)
class CsvFiles:
    """The header of each non-empty file, and all ``records`` (``file``, ``text``) excluding blank lines."""

    headers: dict[str, str]
    records: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "CsvFiles":
        """Read a file or directory with LF or CRLF line endings. Raise on an unterminated quoted field."""
        lines_df = spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
            "value AS text",
        )
        files = _extract_headers(
            lines_df, F.bool_or(has_unclosed_quote("text")).alias("has_breaks")
        )
        files = files.withColumn("is_cut", has_unclosed_quote("header")).collect()
        headers = {row.file: row.header for row in files}
        records_df = lines_df
        if multiline_files := [row.file for row in files if row.has_breaks]:
            merged_df = _merge_multiline_records(
                lines_df.where(F.col("file").isin(multiline_files))
            )
            records_df = lines_df.where(
                ~F.col("file").isin(multiline_files)
            ).unionByName(merged_df)
            if multiline_header_files := [row.file for row in files if row.is_cut]:
                headers |= dict(
                    _extract_headers(
                        merged_df.where(F.col("file").isin(multiline_header_files))
                    ).collect()
                )
        return cls(headers, _clean_records(records_df).drop("block"))


def _clean_records(records_df: DataFrame) -> DataFrame:
    text = F.expr(r"IF(endswith(text, '\r'), left(text, length(text) - 1), text)")
    return records_df.where(~F.col("text").isin("", "\r")).withColumn("text", text)


def _extract_headers(records_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    indexed_df = _clean_records(records_df).withColumn(
        "place", F.struct("block", F.monotonically_increasing_id())
    )
    return indexed_df.groupBy("file").agg(
        F.min_by("text", "place").alias("header"), *extra_aggs
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into complete records, each tagged with the ``block`` in which it starts."""
    parities = {
        "from_outside": has_unclosed_quote("text"),
        "from_inside": has_unclosed_quote("text", starts_inside=True),
    }
    lines_df = pin_partitions(lines_df).withColumns(parities)
    summaries_df = lines_df.drop("text").mapInArrow(
        _summarize_blocks, from_arrow_schema(_BLOCK_SUMMARY_SCHEMA)
    )
    continuations = _find_continuation_blocks(summaries_df.collect())
    broadcast_continuations = lines_df.sparkSession.sparkContext.broadcast(
        continuations
    )

    def build_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, block_batches in _group_by_block(batches):
            yield from _pieces(
                block, block_batches, broadcast_continuations.value.get(block)
            )

    fragments_df = lines_df.mapInArrow(
        build_fragments, from_arrow_schema(_FRAGMENT_SCHEMA)
    )
    complete_df = fragments_df.where("begun_in IS NULL").drop("begun_in")
    if not continuations:
        return complete_df
    sorted_texts = F.sort_array(F.collect_list(F.struct("block", "text")))["text"]
    cross_block_df = (
        fragments_df.where("begun_in IS NOT NULL")
        .groupBy("file", "begun_in")
        .agg(F.array_join(sorted_texts, "\n"))
    )
    return complete_df.union(cross_block_df)


def _compute_quote_state(
    from_outside: np.ndarray, from_inside: np.ndarray, starts_inside: bool
) -> np.ndarray:
    """Return whether a quote is open after each line, given its end state when starting outside and inside quotes.

    A line with the same end state in both cases resets the state. After a reset, the state follows the parity of
    the number of lines that toggle it.
    """
    toggles = np.cumsum(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(toggles)), -1)
    )
    return (
        toggles
        + np.where(
            last_reset >= 0,
            from_outside[last_reset] - toggles[last_reset],
            starts_inside,
        )
    ) % 2 == 1


def _get_quote_parities(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("from_outside", "from_inside")
    ]


def _summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, block_batches in _group_by_block(batches):
        from_outside, from_inside, exits_quotes = False, True, False
        for parities in map(_get_quote_parities, block_batches):
            in_quotes = _compute_quote_state(*parities, from_inside)
            from_outside, from_inside = (
                _compute_quote_state(*parities, from_outside)[-1],
                in_quotes[-1],
            )
            exits_quotes |= not in_quotes.all()
        yield pa.record_batch(
            [[value] for value in (*block, from_outside, from_inside, exits_quotes)],
            schema=_BLOCK_SUMMARY_SCHEMA,
        )


def _find_continuation_blocks(summaries: Collection[tuple]) -> dict[Block, int]:
    """Map each block that starts inside quotes to the offset of its record's first block. Expects one row per block."""
    continuations = {}
    for file, blocks in groupby(sorted(summaries), key=lambda summary: summary[0]):
        in_quotes, start_block = False, 0
        for _, block, from_outside, from_inside, exits_quotes in blocks:
            if in_quotes:
                continuations[file, block] = start_block
            if exits_quotes or not in_quotes:
                start_block = block
            in_quotes = from_inside if in_quotes else from_outside
        if in_quotes:
            raise InvalidInputError(
                f"{file} has a quote that never closes, after byte {start_block}"
            )
    return continuations


def _pieces(
    block: Block, batches: Iterable[pa.RecordBatch], start_block: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield a block's complete records and cross-block fragments. ``begun_in`` holds a fragment's starting block."""

    def join_lines(
        lines: pa.Array, offsets: np.ndarray, origin_block: int | None
    ) -> pa.RecordBatch:
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
        constants = (
            pa.repeat(pa.scalar(value, dtype), len(texts))
            for value, dtype in zip((*block, origin_block), _FRAGMENT_SCHEMA.types)
        )
        return pa.record_batch([*constants, texts], schema=_FRAGMENT_SCHEMA)

    pending_lines = pa.array([], pa.string())
    for batch in batches:
        in_quotes = _compute_quote_state(
            *_get_quote_parities(batch),
            start_block is not None or len(pending_lines) > 0,
        )
        offsets = np.append(0, len(pending_lines) + np.flatnonzero(~in_quotes) + 1)
        lines = pa.concat_arrays([pending_lines, batch["text"].cast(pa.string())])
        if start_block is not None and len(offsets) > 1:
            yield join_lines(lines, offsets[:2], start_block)
            start_block, offsets = None, offsets[1:]
        yield join_lines(lines, offsets, None)
        pending_lines = lines[offsets[-1] :]
    if len(pending_lines):
        yield join_lines(
            pending_lines,
            np.array([0, len(pending_lines)]),
            block[1] if start_block is None else start_block,
        )


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Block, Iterator[pa.RecordBatch]]]:
    def split_by_block(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        run_ends = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in _BLOCK_FIELDS)
        ).tolist()
        return (batch[start:end] for start, end in pairwise([0, *run_ends]))

    chunks = (chunk for batch in batches for chunk in split_by_block(batch))
    return groupby(
        chunks, key=lambda chunk: (chunk["file"][0].as_py(), chunk["block"][0].as_py())
    )
