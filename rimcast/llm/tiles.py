"""Prefiltering of document groups for candidate matches, using short bitmaps and tiles of bounded size.

A document's bitmap holds the parity of its shingle count in each of many bins. The Hamming distance between two
bitmaps is at most the size of the symmetric difference of their shingle sets, so the filter has no false negatives
(Sandes et al., "Bitmap Filter", 2020).

An *assignment* maps the document ``id`` of a ``component`` to a ``group``, with a weight of ``places``. The document
must be compared with the members of every other ``party`` in that group.
"""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rimcast.llm.batches import get_data_and_offsets, splitmix64
from rimcast.llm.joins import join_aggregate

SEAT = ("group", "party", "id", "component", "places")

_BITS_PER_SHINGLE, _LEAST_BITS = 2, 128
_CANDIDATES_SCHEMA = pa.schema(
    {"tile": pa.int64(), "id": pa.int64(), "component": pa.int64()}
)


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap whose length is a power of two, with two to four bits per shingle."""
    n_bits = max(1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length(), _LEAST_BITS)
    return np.packbits(
        np.bincount((shingles & (n_bits - 1)).view(np.int64), minlength=n_bits) & 1
    ).tobytes()


def has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("is_split")


def compute_group_sizes(assignments: DataFrame) -> DataFrame:
    """Compute each group's ``n_members``, heaviest party (``main``), its weight (``inner``) and the rest (``outer``)."""
    party_sizes = assignments.groupBy("group", "party").agg(
        F.sum("places").alias("places"), F.count("*").alias("n_members")
    )
    heaviest = F.max(F.struct("places", "party"))
    return party_sizes.groupBy("group").agg(
        F.sum("n_members").alias("n_members"),
        heaviest["party"].alias("main"),
        heaviest["places"].alias("inner"),
        (F.sum("places") - heaviest["places"]).alias("outer"),
    )


def assign_tiles(assignments: DataFrame, block_docs: int) -> DataFrame:
    """Hash-partition each group into blocks and list the ``tiles`` (block pairs) that each member belongs to.

    Members of the heaviest party go in the last blocks, which are never paired with each other.
    """
    n_inner_blocks, n_outer_blocks = (
        F.ceil(F.col(weight_col) / block_docs) for weight_col in ("inner", "outer")
    )
    is_inner = F.col("party") == F.col("main")
    id_hash = F.xxhash64("id")
    block = F.col("block")

    def compute_tile_id(other_block: Column) -> Column:
        return F.xxhash64(
            "group", F.least(block, other_block), F.greatest(block, other_block)
        )

    members = join_aggregate(
        assignments, compute_group_sizes(assignments).where("outer > 0"), "group"
    )
    members = members.withColumn(
        "block",
        F.when(is_inner, n_outer_blocks + F.pmod(id_hash, n_inner_blocks)).otherwise(
            F.pmod(id_hash, n_outer_blocks)
        ),
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_inner, n_outer_blocks).otherwise(n_outer_blocks + n_inner_blocks) - 1,
    )
    return members.select(
        "id",
        "component",
        F.transform(F.array_remove(paired_blocks, block), compute_tile_id).alias(
            "tiles"
        ),
    )


def join_tile_documents(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Join ``members`` to ``documents`` and explode ``tiles`` into one row per member and tile, sorted by ``tile``."""
    exploded = (
        members.join(documents, "id")
        .withColumn("tile", F.explode("tiles"))
        .drop("tiles")
    )
    # Tile sizes are skewed; range partitioning balances them, whereas hash partitioning does not.
    return exploded.repartitionByRange("tile").sortWithinPartitions("tile")


def screen_tiles(
    members: DataFrame, documents: DataFrame, threshold_percent: int
) -> DataFrame:
    """Reduce each tile to the clusters that pass the ``size`` and ``bitmap`` filters, returned as new ``tiles``.

    Pairs are never materialized, and a cluster found in several tiles is deduplicated.
    """

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            clusters = _find_clusters(batch, threshold_percent)
            cluster_hashes = np.zeros(len(batch), np.uint64)
            np.add.at(
                cluster_hashes,
                clusters,
                splitmix64(batch["id"].to_numpy().view(np.uint64) + np.uint64(1)),
            )
            clustered = pa.record_batch(
                [
                    cluster_hashes[clusters].view(np.int64),
                    batch["id"],
                    batch["component"],
                ],
                schema=_CANDIDATES_SCHEMA,
            )
            yield clustered.filter(np.bincount(clusters)[clusters] > 1)

    candidates = join_tile_documents(members, documents.select("id", "size", "bitmap"))
    candidates = candidates.mapInArrow(
        filter_candidates, from_arrow_schema(_CANDIDATES_SCHEMA)
    )
    return candidates.distinct().select(
        "id", "component", F.array("tile").alias("tiles")
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = np.searchsorted(
            batch["tile"].to_numpy(), batch["tile"][-1].as_py()
        )
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending


def _find_clusters(batch: pa.RecordBatch, threshold_percent: int) -> np.ndarray:
    """Label each row with the index of the first row in its tile that is connected to it by candidate matches."""
    tiles, components, sizes = (
        batch[name].to_numpy() for name in ("tile", "component", "size")
    )
    widths = np.diff(get_data_and_offsets(batch["bitmap"])[1])
    clusters = np.arange(len(batch))
    for width in np.unique(widths):
        # Compare each pair at the width of its shorter bitmap, XOR-folding the longer one to fit.
        row_indices = np.flatnonzero(
            (widths >= width)
            & (threshold_percent * sizes <= 100 * sizes[widths == width].max())
        )
        segments = (
            get_data_and_offsets(batch["bitmap"].take(row_indices))[0]
            .view(np.uint64)
            .reshape(-1, width // 8)
        )
        bitmaps = np.bitwise_xor.reduceat(
            segments, (np.cumsum(widths[row_indices]) - widths[row_indices]) // width
        )
        for left, right in _iter_pair_indices(tiles[row_indices]):
            left_rows = row_indices[left]
            right_rows = row_indices[right]
            min_distance = np.maximum(
                np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(1),
                abs(sizes[left_rows] - sizes[right_rows]),
            )
            is_candidate = (100 + threshold_percent) * min_distance <= (
                100 - threshold_percent
            ) * (sizes[left_rows] + sizes[right_rows])
            is_candidate &= (components[left_rows] != components[right_rows]) & (
                np.minimum(widths[left_rows], widths[right_rows]) == width
            )
            clusters = _union_clusters(
                clusters, left_rows[is_candidate], right_rows[is_candidate]
            )
    return clusters


def _iter_pair_indices(tiles: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within each tile, one index distance at a time. ``tiles`` must be sorted."""
    left = np.arange(len(tiles))
    ends = np.searchsorted(tiles, tiles, side="right")
    for distance in count(1):
        if not len(left := left[left + distance < ends[left]]):
            return
        yield left, left + distance


def _union_clusters(
    clusters: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (clusters[left] != clusters[right]).any():
        np.minimum.at(
            clusters,
            np.maximum(clusters[left], clusters[right]),
            np.minimum(clusters[left], clusters[right]),
        )
        while (clusters[clusters] != clusters).any():
            clusters = clusters[clusters]
    return clusters
