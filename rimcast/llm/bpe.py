"""Byte-pair encode a corpus, encoding text shared between documents only once.

1. Split each text by content-defined chunking with a rolling hash, so a passage yields the same chunks
   regardless of its position. Chunk boundaries may fall inside a word.
2. Count chunk hashes across the corpus and encode each repeated chunk once.
3. For each document, reuse the token ids of its shared chunks and encode the rest. Then re-encode a window
   around each boundary, expanding it until it matches the tokens on both sides.

The result is identical to encoding the whole text. Broadcast hash filters select the shared chunks and the
documents containing them, so only those are shuffled. Hashes only select candidates; chunks are matched by bytes.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rimcast.llm.batches import (
    to_bytes_array,
    chunk_slices,
    iter_chunks,
    materialize_in_chunks,
    get_data_and_offsets,
    splitmix64,
)
from rimcast.llm.bpe_codec import WORD_BREAK, Codec, Piece
from rimcast.llm.columns import text_digest, text_or_empty, unique_column_name
from rimcast.llm.joins import HashScreen, find_hot_keys, salted_join
from rimcast.llm.tokenization import default_tokenizer_path

MEAN_CHUNK_BYTES = 512
WORD_VOCABULARY = "word_bpe_49k.json"

# The Gear rolling hash adds a random value per byte and shifts by two bits, giving a 16-byte window.
_GEAR_TABLE = (splitmix64(np.arange(1, 257, dtype=np.uint64)) >> 32).astype(np.uint32)
_WINDOW_BYTES = 16

_CHUNK_TYPE = pa.struct({"hash": pa.int64(), "start": pa.int32(), "end": pa.int32()})
_CHUNKED_SCHEMA = pa.schema(
    {"digest": pa.binary(), "chunks": pa.list_(_CHUNK_TYPE), "text": pa.binary()}
)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    decode: bool = False,
    mean_chunk_bytes: int = MEAN_CHUNK_BYTES,
) -> DataFrame:
    """Add ``token_ids`` for the full ``text`` and, if ``decode`` is set, the round-tripped text as ``decoded``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and defaults to the word vocabulary in ``TOKENIZER_DIR``.
    No special tokens, truncation or padding are applied. ``mean_chunk_bytes`` does not affect the result.

    Each row's result depends only on its text, so ``doc_id`` may be null or duplicated, and duplicate rows are kept.
    Texts may be any length; null or empty text yields no token ids. An empty table yields no rows.
    """
    definition = _broadcast_tokenizer(docs, tokenizer_path)
    chunks_col = unique_column_name(docs, "known")
    result_col = unique_column_name(docs, "result")
    fields = {"token_ids": pa.list_(pa.int32())} | (
        {"decoded": pa.string()} if decode else {}
    )

    @F.arrow_udf(from_arrow_schema(pa.schema(fields)))
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        codec = _get_codec(definition.value)
        for texts, chunks in batches:
            for rows in chunk_slices(texts):
                ids = _to_list_array(
                    list(
                        map(
                            codec.stitch,
                            to_bytes_array(texts[rows]),
                            _pieces(chunks[rows]),
                        )
                    ),
                    codec.id_type,
                )
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)] if decode else [ids], list(fields)
                )

    chunked_df = with_shared_chunks(docs, chunks_col, definition, mean_chunk_bytes)
    encoded_df = chunked_df.withColumn(
        result_col, encode_batches(text_or_empty(), F.coalesce(chunks_col, F.array()))
    )
    return encoded_df.withColumns(
        {name: F.col(result_col)[name] for name in fields}
    ).drop(chunks_col, result_col)


def decode_documents(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, into a ``decoded`` column.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    definition = _broadcast_tokenizer(df, tokenizer_path)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_get_codec(definition.value).decode, batches)

    return df.withColumn(
        "decoded", decode_batches(F.col("token_ids").cast("array<int>"))
    )


def with_shared_chunks(
    docs: DataFrame, output_col: str, definition: Broadcast, mean_chunk_bytes: int
) -> DataFrame:
    """Add a sorted array of ``start``, ``end`` and ``ids`` for each row's repeated chunks, or null if it has none."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_get_codec(definition.value).encode, to_bytes_array(texts)), pa.binary()
        )

    hashes_df = materialize_in_chunks(
        _chunk_documents(docs, mean_chunk_bytes).select("digest", "chunks.hash")
    )
    hashes_df = hashes_df.withColumn("hash", F.explode("hash"))
    shared_filter = HashScreen.of(
        hashes_df.groupBy("hash").count().where("count > 1"), F.col("hash")
    )
    digest_col = unique_column_name(docs, "digest")
    key_col = unique_column_name(docs, "key")
    keyed_df = docs.withColumn(digest_col, text_digest()).withColumn(
        key_col, F.xxhash64(digest_col)
    )
    candidates_df, unmatched_df = HashScreen.of(
        shared_filter.passing(hashes_df), F.xxhash64("digest")
    ).split(keyed_df, key_col)

    # Salt hot chunks to avoid skew; each is encoded once per salt bucket.
    hot_keys_df = find_hot_keys(shared_filter.passing(hashes_df), "hash", "lanes")
    occurrences_df = shared_filter.passing(
        _chunk_documents(candidates_df, mean_chunk_bytes).select(
            "digest", "text", F.inline("chunks")
        )
    )
    by_chunk = occurrences_df.join(hot_keys_df, "hash", "left").groupBy(
        F.expr("substring(text, start + 1, end - start) AS chunk"),
        F.expr("pmod(xxhash64(digest), lanes)"),
    )
    chunks_df = by_chunk.agg(
        F.collect_set(F.struct(F.hex("digest").alias("digest"), "start", "end")).alias(
            "uses"
        )
    )
    encoded_df = chunks_df.select(encode("chunk").alias("ids"), "uses").select(
        "ids", F.inline("uses")
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("start", "end", "ids"))).alias(
        output_col
    )
    joined_df = salted_join(
        candidates_df,
        encoded_df.groupBy(F.unhex("digest").alias(digest_col)).agg(sorted_chunks),
        digest_col,
        "doc_id",
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True).drop(
        digest_col, key_col
    )


def find_chunk_boundaries(texts: pa.Array, mean_bytes: int) -> list[list[int]]:
    """Return the chunk boundaries of each UTF-8 text as byte offsets, including 0 and the text's length.

    A boundary is placed after each window whose hash is at or below a threshold, unless it would split a
    character or is too close to the previous candidate boundary or the start of the text.
    """
    data, offsets = get_data_and_offsets(texts)
    hashes = _GEAR_TABLE[data]
    for width in (1, 2, 4, 8):
        hashes[width:] += hashes[:-width] << 2 * width
    boundaries = np.flatnonzero(hashes[:-1] <= 0xFFFFFFFF // mean_bytes) + 1
    starts = offsets[np.searchsorted(offsets, boundaries, side="right") - 1]
    is_valid = (boundaries - starts >= _WINDOW_BYTES) & (
        data[boundaries] & 0xC0 != 0x80
    )
    boundaries = boundaries[is_valid]
    starts = starts[is_valid]
    boundaries = boundaries[
        boundaries - np.maximum(starts, np.append(0, boundaries)[:-1])
        >= mean_bytes // 8
    ]
    by_text = np.split(boundaries, np.searchsorted(boundaries, offsets[1:-1]))
    return [
        [0, *(bounds - start).tolist(), end - start]
        for bounds, (start, end) in zip(by_text, pairwise(offsets.tolist()))
    ]


def _chunk_documents(docs: DataFrame, mean_bytes: int) -> DataFrame:
    """Split texts into ``chunks``, skipping those with no word break, which boundary repair would fully re-encode."""

    def hash_chunks(text: bytes, bounds: list[int]) -> list[tuple[int, int, int]]:
        reusable_spans = (
            (start, end)
            for start, end in pairwise(bounds)
            if WORD_BREAK.search(text, start, end)
        )
        return [
            (xxhash.xxh3_64_intdigest(text[start:end]) >> 1, start, end)
            for start, end in reusable_spans
        ]

    def chunk_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            chunks = map(
                hash_chunks,
                to_bytes_array(batch["text"]),
                find_chunk_boundaries(batch["text"], mean_bytes),
            )
            yield pa.record_batch(
                [batch["digest"], list(chunks), batch["text"]], schema=_CHUNKED_SCHEMA
            )

    texts_df = docs.select(
        text_digest().alias("digest"), text_or_empty().cast("binary").alias("text")
    )
    return texts_df.mapInArrow(chunk_texts, from_arrow_schema(_CHUNKED_SCHEMA))


def _pieces(encoded_chunks: pa.ListArray) -> Iterator[list[Piece]]:
    starts, ends, ids = encoded_chunks.flatten().flatten()
    pieces = list(
        zip(starts.to_numpy().tolist(), ends.to_numpy().tolist(), to_bytes_array(ids))
    )
    offsets = encoded_chunks.offsets
    return (
        pieces[start:end]
        for start, end in pairwise((offsets.to_numpy() - offsets[0].as_py()).tolist())
    )


def _to_list_array(packed_ids: list[bytearray], id_type: str) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, packed_ids)]) // np.dtype(id_type).itemsize
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed_ids), id_type).astype(np.int32)
    )


def _broadcast_tokenizer(df: DataFrame, path: str | None) -> Broadcast:
    definition = Path(path or default_tokenizer_path(WORD_VOCABULARY)).read_text(
        encoding="utf-8"
    )
    return df.sparkSession.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> Codec:
    """Return one cached codec per Python worker, so its word cache is reused across tasks."""
    return Codec(definition)
