"""Compute exact phrase (n-gram) counts for a corpus, emitting rows only for frequent phrases.

Most phrases occur once, so one row per phrase would shuffle many times the size of the corpus. Instead, each task
counts a chunk of text, hash-partitions the counts into groups by phrase and sends each group one compressed block.
The number of groups is chosen to keep each group small. If that would make the blocks too small, the counts are
shuffled in multiple steps, with partial aggregation at each. A phrase takes one entry per block regardless of
its frequency.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rimcast.llm.batches import (
    Words,
    to_bytes_array,
    iter_chunks,
    hash_strings,
    materialize_in_chunks,
    get_data_and_offsets,
    splitmix64,
)
from rimcast.llm.columns import text_or_empty
from rimcast.llm.joins import get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"
TEXT_BYTES_PER_GROUP = 4 << 20
MAX_FAN_OUT = 1024

_GROUPS_PER_TASK = 16

# Phrases never span these punctuation marks and line breaks.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(_PHRASE_DELIMITERS, b"\n" * len(_PHRASE_DELIMITERS)).lower(),
    np.uint8,
)

_BLOCKS_SCHEMA = pa.schema(
    {"group": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
)
_COUNTS_SCHEMA = pa.schema({"key": pa.string(), "count": pa.int64()})


def count_phrases(docs: DataFrame, longest: int, min_count: int) -> DataFrame:
    """Return ``lang``, ``words`` and ``count`` for phrases of up to ``longest`` words seen at least ``min_count`` times.

    Texts are lowercased (A-Z only) and split into segments on line breaks and ``.,;:!?``, then into words on spaces
    and tabs. Occurrences may overlap. The empty phrase holds the total word count of its language. Every subphrase
    of a returned phrase is also returned, since it is at least as frequent.
    """
    # A key is the language and the words, joined by spaces. Hex-encode the language so it cannot contain a separator.
    language = F.hex(F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(language.alias("lang"), text_or_empty().alias("text"))
    (total_bytes,) = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()
    partitioner = _Dealer.of(
        max(get_shuffle_partitions(docs), total_bytes // TEXT_BYTES_PER_GROUP)
    )
    num_partitions = max(
        get_shuffle_partitions(docs), partitioner.n_groups // _GROUPS_PER_TASK
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in iter_chunks(map(_pieces, iter_chunks(batches))):
            yield partitioner.deal(
                *_count_ngrams(segments, longest), TaskContext.get().partitionId()
            )

    def aggregate_blocks(blocks: DataFrame, step: int) -> DataFrame:
        def aggregate_group(group_key: tuple, group_blocks: pa.Table) -> pa.Table:
            counts = _sum_counts(group_blocks)
            if step < partitioner.steps:
                return pa.table(
                    partitioner.deal(
                        counts, hash_strings(counts["key"], step), group_key[0].as_py()
                    )
                )
            return pa.table(counts.filter(pc.greater_equal(counts["count"], min_count)))

        schema = from_arrow_schema(
            _BLOCKS_SCHEMA if step < partitioner.steps else _COUNTS_SCHEMA
        )
        return (
            blocks.repartitionById(num_partitions, "group")
            .groupBy("group")
            .applyInArrow(aggregate_group, schema)
        )

    aggregated = texts.mapInArrow(count_partition, from_arrow_schema(_BLOCKS_SCHEMA))
    for step in range(1, partitioner.steps + 1):
        aggregated = aggregate_blocks(aggregated, step)
    parsed = aggregated.select(F.split("key", " ").alias("parts"), "count")
    return materialize_in_chunks(
        parsed.selectExpr(
            "string(unhex(parts[0])) AS lang",
            "slice(parts, 2, size(parts)) AS words",
            "count",
        )
    )


@dataclass(frozen=True)
class _Dealer:
    """Multi-step hash partitioner for phrase counts.

    A group id has ``steps`` digits in base ``fan_out``. Each step shifts in a digit that depends only on the phrase.
    """

    fan_out: int
    steps: int

    @classmethod
    def of(cls, min_groups: int) -> "_Dealer":
        steps = max(math.ceil(math.log(min_groups, MAX_FAN_OUT)), 1)
        return cls(math.ceil(min_groups ** (1 / steps)), steps)

    @property
    def n_groups(self) -> int:
        return self.fan_out**self.steps

    def deal(
        self, counts: pa.RecordBatch, hashes: np.ndarray, origin: int
    ) -> pa.RecordBatch:
        digits = (hashes % self.fan_out).astype(np.uint16)
        sorted_counts = counts.take(np.argsort(digits, kind="stable"))
        group_sizes = np.bincount(digits)
        offsets = np.append(0, np.cumsum(group_sizes[group_sizes > 0]))
        key_blocks = to_bytes_array(
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, sorted_counts["key"]), "\n"
            )
        )
        count_blocks = np.split(sorted_counts["count"].to_numpy(), offsets[1:])[:-1]
        group_ids = (
            origin * self.fan_out + np.flatnonzero(group_sizes)
        ) % self.n_groups
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.record_batch(
            [
                group_ids.tolist(),
                list(map(compress, key_blocks)),
                list(map(compress, count_blocks)),
            ],
            schema=_BLOCKS_SCHEMA,
        )


def _pieces(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Lowercase the texts and split them on phrase delimiters, returning each segment with its language."""
    data, offsets = get_data_and_offsets(batch["text"])
    normalized = pa.LargeStringArray.from_buffers(
        len(batch), *map(pa.py_buffer, (offsets, _NORMALIZATION_TABLE[data]))
    )
    segments = pc.split_pattern(normalized.cast(pa.string()), "\n")
    return pa.record_batch(
        {
            "lang": batch["lang"].take(pc.list_parent_indices(segments)),
            "text": segments.values,
        }
    )


def _count_ngrams(
    segments: pa.RecordBatch, longest: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the counts and hashes of all n-grams, keying each by the dictionary codes of its prefix and last word."""
    words = Words.of(segments["text"])
    languages = segments["lang"].cast(pa.string()).dictionary_encode()
    ngram_codes = languages.indices.to_numpy()[words.rows]
    starts = np.arange(len(words.codes))
    keys = [languages.dictionary]
    counts = [np.bincount(ngram_codes, minlength=len(languages.dictionary))]
    hashes = [hash_strings(languages.dictionary)]
    word_hashes = hash_strings(words.distinct, seed=1)
    segment_ends = np.cumsum(words.counts)[words.rows]
    for offset in range(longest):
        in_bounds = starts + offset < segment_ends[starts]
        starts = starts[in_bounds]
        encoded = pa.array(
            ngram_codes[in_bounds].astype(np.int64) << 32 | words.codes[starts + offset]
        ).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        ngram_codes = encoded.indices.to_numpy()
        prefixes = distinct_ngrams >> 32
        last_words = distinct_ngrams & 0xFFFFFFFF
        keys.append(
            pc.binary_join_element_wise(
                keys[-1].take(prefixes), words.distinct.take(last_words), " "
            )
        )
        hashes.append(splitmix64(hashes[-1][prefixes] + word_hashes[last_words]))
        counts.append(np.bincount(ngram_codes))
    return pa.record_batch(
        [pa.concat_arrays(keys), np.concatenate(counts)], schema=_COUNTS_SCHEMA
    ), np.concatenate(hashes)


def _sum_counts(blocks: pa.Table) -> pa.RecordBatch:
    decompress = zstandard.ZstdDecompressor().decompress
    key_blocks = pa.array(
        map(decompress, blocks["keys"].to_pylist()), pa.binary()
    ).view(pa.string())
    encoded = pc.split_pattern(key_blocks, "\n").values.dictionary_encode()
    counts = np.frombuffer(
        b"".join(map(decompress, blocks["counts"].to_pylist())), np.int64
    )
    totals = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(totals, encoded.indices.to_numpy(), counts)
    return pa.record_batch([encoded.dictionary, totals], schema=_COUNTS_SCHEMA)
