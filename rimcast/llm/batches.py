"""Arrow and NumPy helpers for processing batches of text in Spark tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from rimcast.runtime import materialize

CHUNK_BYTES = 2 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialize_in_chunks(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with Arrow batches temporarily capped at ``CHUNK_BYTES``, unless the session sets a limit.

    Spark's default batches reach 64 MB on text data, and both the JVM and Python keep several in memory.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is not None:
        return materialize(df)
    conf.set(_MAX_BATCH_BYTES_KEY, CHUNK_BYTES)
    try:
        return materialize(df)
    finally:
        conf.unset(_MAX_BATCH_BYTES_KEY)


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices with about ``CHUNK_BYTES`` of text each to bound memory use. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(texts)]):
        yield slice(start, end)
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones by applying ``chunk_slices`` to their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    )


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer of a string or binary array and the value offsets into it."""
    binary = values.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_bytes_array(values: pa.Array) -> np.ndarray:
    """Convert a string or binary array to a NumPy array of Python ``bytes``."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(values: pa.Array, seed: int = 0) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_array(values), repeat(seed)),
        np.uint64,
        len(values),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words: ``codes`` index into ``distinct``, and ``rows`` holds each word's row."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.dictionary_encode()
        rows = pc.list_parent_indices(tokens).to_numpy()[is_word]
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word],
            rows,
            np.bincount(rows, minlength=len(texts)),
        )

    def runs(self, hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        """Combine word hashes into a hash of the n-gram starting at each word, truncated at the end of its text."""
        ngram_hashes = hashes.copy()
        for offset in range(1, ngram_size):
            ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
            ngram_hashes[:-offset] += hashes[offset:] * (
                self.rows[offset:] == self.rows[:-offset]
            )
        return splitmix64(ngram_hashes)
