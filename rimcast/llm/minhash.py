"""Shingling, MinHash signatures and near-duplicate matching within a small group of documents."""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rimcast.llm.batches import Words, hash_strings, splitmix64

BYTES_PER_MINHASH = 2

_HASHES_PER_STEP, _LEAST_STEP = 128_000, 64


class DocumentSketch(NamedTuple):
    """A document's signature and shingles. Documents sharing a ``label`` are already in one connected component."""

    label: int
    signature: bytes
    shingles: np.ndarray


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for linking texts whose word shingle sets have a Jaccard similarity of at least ``percent``.

    A pair with similarity ``s`` shares no band with probability ``(1 - s ** rows) ** bands``. With the
    defaults, this false negative rate is 1 in 760,000 at the threshold and 1 in 400 million at 0.8.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 50
    rows: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Any text with words has at least one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        shingle_hashes = words.runs(
            hash_strings(words.distinct)[words.codes], self.shingle_words
        )
        starts = np.cumsum(words.counts) - words.counts
        ends = starts + np.maximum(
            words.counts - self.shingle_words + 1, words.counts > 0
        )
        return [
            _sorted_distinct(shingle_hashes[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    @property
    def miss_probability(self) -> float:
        """The probability that a pair exactly at the similarity threshold shares no LSH band."""
        return max(
            (1 - (self.percent / 100) ** self.rows) ** self.bands,
            sys.float_info.epsilon,
        )

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> list[bytes]:
        """Return each set's signature: the low 16 bits of each of its ``bands * rows`` MinHash values."""
        return [
            self.minima(shingles, self.bands * self.rows).astype("<u2").tobytes()
            for shingles in shingle_sets
        ]

    def minima(self, shingles: np.ndarray, count: int, family: int = 0) -> np.ndarray:
        """Return the set's minimum under each of ``count`` hash functions. Each ``family`` uses different functions."""
        multipliers, offsets = _generate_hash_coefficients(
            count, self.seed * count + (family << 48)
        )
        min_hashes = np.full(count, 0xFFFFFFFF, np.uint32)
        batch_size = max(_HASHES_PER_STEP // count, _LEAST_STEP)
        for start in range(0, len(shingles), batch_size):
            hashes = multipliers * shingles[start : start + batch_size].astype(
                np.uint32
            )
            hashes += offsets
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return min_hashes

    def spanning_links(
        self, sketches: Sequence[DocumentSketch]
    ) -> Iterator[tuple[int, int]]:
        """Yield label pairs that form a spanning forest of the group's similarity graph.

        Pairs are prefiltered by signature, and only the remaining candidates are compared on their full shingle sets.
        """
        signatures = np.frombuffer(
            b"".join(sketch.signature for sketch in sketches), "<u2"
        ).reshape(len(sketches), -1)
        labels = np.array([sketch.label for sketch in sketches])
        for i, sketch in enumerate(sketches[:-1]):
            candidates = i + np.flatnonzero(labels[i:] != labels[i])
            for j in candidates[
                (signatures[candidates] == signatures[i]).sum(axis=1)
                >= self._least_agreement
            ]:
                if labels[j] != labels[i] and self._is_similar(
                    sketch.shingles, sketches[j].shingles
                ):
                    yield sketch.label, sketches[j].label
                    labels[labels == labels[j]] = labels[i]

    @property
    def _least_agreement(self) -> float:
        """The minimum number of matching MinHash values: six standard deviations below the mean at the threshold."""
        n_hashes = self.bands * self.rows
        threshold = self.percent / 100
        return n_hashes * threshold - 6 * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )

    def _is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.concatenate([left, right])
        merged.sort(kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return intersection_size > 0 and 100 * intersection_size >= self.percent * (
            len(merged) - intersection_size
        )


@lru_cache(maxsize=16)
def _generate_hash_coefficients(
    count: int, first: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate ``a`` (odd) and ``b`` for the universal multiply-add hash family ``(a * x + b) mod 2 ** 32``."""
    random_bits = splitmix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(first)
    )[:, None]
    return (random_bits >> 32).astype(np.uint32) | 1, random_bits.astype(np.uint32)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first_occurrence = np.ones(len(values), bool)
    is_first_occurrence[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first_occurrence]
