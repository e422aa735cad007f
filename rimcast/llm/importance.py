"""Importance resampling to select the documents most similar to a target corpus.

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its mean log probability ratio
under the two models. Gumbel top-k sampling then selects documents by those weights without replacement, as in
Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).

Each text is scanned once, map-side. Only the bucket counts and one narrow row per document are shuffled.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.llm.batches import (
    to_bytes_array,
    chunk_slices,
    iter_chunks,
    materialize_in_chunks,
    get_data_and_offsets,
)
from rimcast.llm.columns import text_or_empty
from rimcast.llm.joins import join_by_digest
from rimcast.operators.numbering import with_row_number
from rimcast.operators.relational import join_with_isolated_shuffle

# Weights and scores are natural logarithms in integer thousandths, so their sums are order-independent.
SCALE = 1000

# The driver holds the counts and log ratios of all buckets, at 8 bytes each.
MAX_BUCKETS = 1 << 22

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that assigns every n-gram of ``shortest`` to ``longest`` words to a bucket by CRC-32.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    shortest: int = 1
    longest: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shortest <= self.longest
            or not 1 <= self.n_buckets <= MAX_BUCKETS
        ):
            raise ValueError(
                f"Features need 1 <= shortest <= longest, and from 1 to {MAX_BUCKETS} buckets"
            )

    @property
    def bucket_type(self) -> np.dtype:
        return np.dtype("<u2" if self.n_buckets <= 1 << 16 else "<u4")

    def scan(self, text: bytes) -> tuple[int, bytes]:
        """Return the word count of a UTF-8 text and the packed bucket indices of its features.

        After separators are normalized to single spaces, every n-gram is a substring of the text.
        """
        words = text.translate(_NORMALIZATION_TABLE).split()
        normalized = b" ".join(words)
        lengths = range(self.shortest, self.longest + 1)
        matches = chain.from_iterable(
            _ngram_pattern(n).finditer(normalized, overlapped=True, concurrent=False)
            for n in lengths
        )
        checksums = np.fromiter(
            map(zlib.crc32, map(regex.Match.group, matches)), np.uint32
        )
        return (
            len(words),
            (checksums % self.n_buckets).astype(self.bucket_type).tobytes(),
        )

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bucket indices of several texts and each text's offset into them."""
        data, offsets = get_data_and_offsets(packed)
        return data.view(self.bucket_type), offsets // self.bucket_type.itemsize


@dataclass(frozen=True)
class ResamplingResult:
    """The result of resampling ``docs``."""

    docs: DataFrame
    ranked: DataFrame

    def scores(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``n_features``, ``weight``, ``score`` and 1-based ``rank`` if sampled."""
        return self.ranked.select("doc_id", "n_features", "weight", "score", "rank")

    def documents(self) -> DataFrame:
        """Return the sampled rows with their ``rank``. Rows with the same ID and text share one representative row."""
        sampled = self.ranked.filter("rank IS NOT NULL").select(
            F.struct("doc_id", "text_hash").alias("identity"), "rank"
        )
        keyed_docs = self.docs.select(
            F.struct(*_identity()).alias("identity"),
            F.struct(self.docs["*"]).alias("document"),
        )
        sampled_keys = sampled.select(
            "identity", F.lit(True).alias("is_drawn")
        ).distinct()
        matched = join_by_digest(
            keyed_docs, sampled_keys, "identity", "identity"
        ).filter("is_drawn")
        deduplicated = matched.groupBy("identity").agg(
            F.first("document").alias("document")
        )
        ranked_doc = (
            F.col("document").withField("rank", F.col("rank")).alias("document")
        )
        return (
            join_with_isolated_shuffle(sampled, deduplicated, ["identity"])
            .select(ranked_doc)
            .select("document.*")
        )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    features: HashedNgrams = HashedNgrams(),
    seed: int = 2024,
) -> ResamplingResult:
    """Sample ``percent`` of the ``docs`` (``doc_id``, ``text``) that have at least ``min_words`` words.

    Documents similar to ``target`` are favoured. Each bucket gets the log ratio of its relative frequencies in the
    ``text`` of the target and of the documents, with add-one smoothing. A document's ``weight`` is the mean log
    ratio of its features, and its ``score`` adds noise determined only by its ID and the seed. These values and
    the sample size are all rounded down.

    Texts are never truncated. Null or empty text has no features and weight 0. Ties go to the smaller ID.
    A null ID gets the same noise as an empty one and sorts last in a tie. Duplicate rows are counted and sampled
    separately. Other columns are ignored. An empty target is uniform over the buckets; empty ``docs`` gives no rows.
    """
    if not 0 <= percent <= 100:
        raise ValueError("The share to draw must lie between 0 and 100 percent")
    featurized = materialize_in_chunks(
        _extract_features(docs.select(*_identity(), "text"), features)
    )
    source_counts, target_counts = (
        _count_buckets(df, features) + 1.0
        for df in (featurized, _extract_features(target[["text"]], features))
    )
    log_ratios = np.floor(
        SCALE
        * np.log(
            target_counts * source_counts.sum() / (source_counts * target_counts.sum())
        )
    ).astype(np.int64)

    # The row ID is only a tiebreaker, so that sorting a large group of duplicates is spread over many tasks.
    scored = _compute_weights(featurized, log_ratios, features).withColumns(
        {
            "score": F.col("weight") + _gumbel_noise(seed),
            "is_eligible": F.col("n_words") >= min_words,
            "row": F.monotonically_increasing_id(),
        }
    )
    scored = materialize_in_chunks(scored)
    sample_size = scored.filter("is_eligible").count() * percent // 100
    sort_keys = [
        F.desc("is_eligible"),
        F.desc("score"),
        F.asc_nulls_last("doc_id"),
        "text_hash",
        "row",
    ]
    ranked = with_row_number(scored, sort_keys, "rank")
    return ResamplingResult(
        docs,
        ranked.withColumn("rank", F.when(F.col("rank") <= sample_size, F.col("rank"))),
    )


@cache
def _ngram_pattern(n_words: int) -> regex.Pattern:
    """Compile a regex for ``n_words`` words. Lookarounds keep overlapping matches from starting or ending mid-word."""
    return regex.compile(
        rb"(?<![^ ])" + rb" ".join([rb"[^ ]+"] * n_words) + rb"(?![^ ])"
    )


def _identity() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def _extract_features(texts: DataFrame, features: HashedNgrams) -> DataFrame:
    """Replace the ``text`` column with ``n_words`` and the packed ``buckets``."""

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            n_words, buckets = zip(*map(features.scan, to_bytes_array(batch["text"])))
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(n_words, pa.int64())
            )
            yield with_counts.append_column("buckets", pa.array(buckets, pa.binary()))

    schema = (
        texts.drop("text")
        .withColumns({"n_words": F.lit(None).cast("long"), "buckets": F.lit(b"")})
        .schema
    )
    return texts.withColumn("text", text_or_empty()).mapInArrow(
        featurize_partition, schema.toNullable()
    )


def _count_buckets(featurized: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count the features in each bucket, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(features.n_buckets, np.int64)
        for packed in (
            batch["buckets"][row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["buckets"])
        ):
            local_counts += np.bincount(
                features.unpack(packed)[0], minlength=len(local_counts)
            )
        yield pa.record_batch(
            {
                "bucket": np.flatnonzero(local_counts),
                "count": local_counts[local_counts > 0],
            }
        )

    partial_counts = featurized.select("buckets").mapInArrow(
        count_partition, "bucket long, count long"
    )
    totals = partial_counts.groupBy("bucket").sum("count").toArrow()
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _compute_weights(
    featurized: DataFrame, log_ratios: np.ndarray, features: HashedNgrams
) -> DataFrame:
    broadcast_log_ratios = featurized.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["buckets"])
        ):
            buckets, offsets = features.unpack(batch["buckets"])
            totals = np.diff(
                np.append(0, np.cumsum(broadcast_log_ratios.value[buckets]))[offsets]
            )
            n_features = np.diff(offsets)
            with_counts = batch.drop_columns("buckets").append_column(
                "n_features", pa.array(n_features)
            )
            yield with_counts.append_column(
                "weight", pa.array(totals // np.maximum(n_features, 1))
            )

    return featurized.mapInArrow(
        compute_partition_weights,
        "doc_id long, text_hash long, n_words long, n_features long, weight long",
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-SCALE * F.ln(-F.ln(uniform)))
