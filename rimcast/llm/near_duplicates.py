"""Cluster near-duplicate documents with MinHash LSH banding, without enumerating the pairs in any bucket.

1. Documents with identical shingle sets are linked to the first of them, which becomes their representative.
2. Each signature band is hashed to a bucket. Only documents that share a bucket remain candidates.
3. Each candidate is compared with a single document: its *hub*, the best-connected document in any of its
   buckets. This connects most of a duplicate cluster in linear time, regardless of cluster size.
4. Buckets that still span multiple components are *unresolved*. The shingles a member shares with other
   components give an upper bound on the size of any match. The member is pruned from buckets with no document
   within that bound, which eliminates buckets caused by common passages or by templates just below the threshold.
5. Unresolved buckets are merged into *comparison groups*. An oversized group is rebanded on the shingles that
   its members do not have in common; see ``rebanding``.
6. The remaining groups are prefiltered with short bitmaps; see ``tiles``. Texts are fetched only for the clusters
   that pass, and each of those emits a spanning forest.

Every edge is verified against the full shingle sets. Only the two banding stages can produce false negatives,
each at the rate documented in ``MinHash``.
"""

from collections.abc import Iterator
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rimcast.llm.batches import iter_chunks, materialize_in_chunks
from rimcast.llm.columns import text_or_empty, unique_column_name
from rimcast.llm.components import connected_components
from rimcast.llm.joins import join_by_digest, prepare_join_side, join_aggregate
from rimcast.llm.minhash import BYTES_PER_MINHASH, MinHash, DocumentSketch
from rimcast.llm.rebanding import split_oversized_groups
from rimcast.llm.tiles import (
    assign_tiles,
    join_tile_documents,
    parity_bitmap,
    screen_tiles,
    has_multiple_components,
)
from rimcast.runtime import materialize

BLOCK_DOCS = 256

# A document takes one block slot per this many shingles, so blocks of long texts hold fewer documents.
_SHINGLES_PER_SLOT = 4096
_EDGES_PER_BATCH = 10_000

_SHINGLES_SCHEMA = pa.schema(
    {"id": pa.int64(), "component": pa.int64(), "shingle": pa.int64()}
)
_EDGES_SCHEMA = pa.schema({"one": pa.int64(), "other": pa.int64()})


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Words are split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id in the row's
    connected component, and rows with that id are ``kept``. ``block_docs`` controls the tile size and does not
    affect the result.

    Texts are never truncated. A null text, or one without words, has no shingles and no edges. Rows are matched
    on text only, so rows that share an id may be in different components. A row with a null id matches
    nothing, has no component and is kept. Other columns are ignored; empty input produces an empty result.
    """
    return _with_representatives(docs, minhash, block_docs).selectExpr(
        "identity.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "identity.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row, with the smallest id, per ``find_near_duplicates`` component, plus all rows with a null id.

    Rows with the same id and text are deduplicated even if the text has no words. Unrelated texts that share
    an id are all kept.
    """
    key_col, is_representative_col, row_number_col = (
        unique_column_name(docs, base_name)
        for base_name in ("identity", "is_leader", "place")
    )
    clustered = _with_representatives(docs, minhash, BLOCK_DOCS).where(
        "identity.doc_id IS NOT NULL"
    )
    duplicates = (
        clustered.groupBy("identity", "leader")
        .count()
        .where("identity != leader OR count > 1")
    )
    duplicates = duplicates.selectExpr("identity", "identity = leader").toDF(
        key_col, is_representative_col
    )
    flagged = join_by_digest(
        docs.withColumn(key_col, _identity()), duplicates, key_col, key_col
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    deduplicated = (
        flagged.where(F.col(is_representative_col))
        .withColumn(row_number_col, row_number)
        .where(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return (
        flagged.where(F.isnull(is_representative_col))
        .union(deduplicated)
        .drop(key_col, is_representative_col)
    )


def _with_representatives(
    docs: DataFrame, minhash: MinHash, block_docs: int
) -> DataFrame:
    """Return each row's ``identity``, ``size`` and representative (``leader``), its component's smallest identity."""
    texts = docs.select(_identity().alias("identity"), text_or_empty().alias("text"))
    sketches = materialize_in_chunks(
        _compute_sketches(texts, minhash).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    eligible = sketches.where("identity.doc_id IS NOT NULL AND size > 0")
    digest_stats = eligible.groupBy("digest").agg(
        F.min("id").alias("first"), F.count("*").alias("copies")
    )
    with_first_id = join_by_digest(
        eligible, digest_stats.where("copies > 1").drop("copies"), "digest", "id"
    )
    exact_match_edges = with_first_id.where("id > first").select("id", "first")

    members = materialize(
        _find_bucket_members(
            with_first_id.where("first IS NULL OR id = first"), minhash
        )
    )
    candidate_keys = sketches.select("identity", "id").join(members, "id", "left_semi")
    candidate_texts = (
        join_by_digest(texts, candidate_keys, "identity", "identity")
        .select("id", "text")
        .dropna()
        .distinct()
    )
    candidates = materialize_in_chunks(_prepare_candidates(candidate_texts, minhash))
    initial_components = connected_components(
        _compare(_build_hub_pairs(members), candidates, minhash)
    )

    labelled = members.join(initial_components.toDF("id", "component"), "id", "left")
    unresolved = materialize(
        _filter_unresolved_buckets(
            labelled.withColumn("component", F.coalesce("component", "id"))
        )
    )
    viable = materialize_in_chunks(
        _with_largest_partner(unresolved, candidates, minhash)
    )
    group_members = split_oversized_groups(
        materialize(_assign_comparison_groups(viable)), candidates, minhash, block_docs
    )
    tile_members = materialize(
        screen_tiles(
            assign_tiles(group_members, block_docs), candidates, minhash.percent
        )
    )

    edges = exact_match_edges.union(initial_components).union(
        _compare(tile_members, candidates, minhash)
    )
    clustered = sketches.join(
        connected_components(edges).toDF("id", "component"), "id", "left"
    )
    clustered = materialize(
        clustered.selectExpr("identity", "size", "coalesce(component, id) AS component")
    )
    representatives = clustered.groupBy("component").agg(
        F.min("identity").alias("leader"), F.count("*").alias("n_rows")
    )
    joined = join_by_digest(
        clustered,
        representatives.where("n_rows > 1").drop("n_rows"),
        "component",
        "identity",
    )
    return joined.selectExpr("identity", "size", "coalesce(leader, identity) AS leader")


def _identity() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            shingle_sets = minhash.shingle_sets(batch["text"])
            columns = {
                "size": list(map(len, shingle_sets)),
                "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
            }
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    **columns,
                    "signature": minhash.signatures(shingle_sets),
                }
            )

    schema = "identity struct<doc_id: long, text_hash: long>, size long, digest binary, signature binary"
    return texts.mapInArrow(sketch_batches, schema)


def _prepare_candidates(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Add the shingle count, MinHash signature and parity bitmap needed to compare texts."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            shingle_sets = minhash.shingle_sets(batch["text"])
            columns = {
                "size": list(map(len, shingle_sets)),
                "signature": minhash.signatures(shingle_sets),
            }
            bitmaps = list(map(parity_bitmap, shingle_sets))
            yield pa.record_batch(
                {"id": batch["id"], "text": batch["text"], **columns, "bitmap": bitmaps}
            )

    return texts.mapInArrow(
        sketch_batches,
        "id long, text string, size long, signature binary, bitmap binary",
    )


def _find_bucket_members(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``id``, shared ``buckets`` and ``hub`` of each document that shares an LSH bucket."""
    band_bytes = minhash.rows * BYTES_PER_MINHASH
    band = F.col("band")
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    bucketed = banded.select(
        "id",
        F.xxhash64(
            band, F.substring("signature", band * band_bytes + 1, band_bytes)
        ).alias("bucket"),
    )
    shared_buckets = (
        bucketed.groupBy("bucket").agg(F.count("*").alias("crowd")).where("crowd > 1")
    )
    members = (
        join_aggregate(bucketed, shared_buckets, "bucket")
        .groupBy("id")
        .agg(
            F.collect_set("bucket").alias("buckets"),
            F.struct(F.sum("crowd").alias("crowd"), "id").alias("standing"),
        )
    )
    memberships = (
        materialize(members).withColumn("bucket", F.explode("buckets")).drop("buckets")
    )
    bucket_hubs = memberships.groupBy("bucket").agg(F.max("standing").alias("leader"))
    return (
        join_aggregate(memberships, bucket_hubs, "bucket")
        .groupBy("id")
        .agg(F.collect_set("bucket").alias("buckets"), F.max("leader").alias("hub"))
    )


def _build_hub_pairs(members: DataFrame) -> DataFrame:
    """Build a two-document tile pairing each document with its hub."""
    pairs = members.where("id != hub.id").selectExpr(
        "array(id) AS tiles", "explode(array(id, hub.id)) AS id"
    )
    return pairs.withColumn("component", F.col("id"))


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, keeping only those ``buckets``."""
    memberships = members.select(
        "id", "component", "hub", F.explode("buckets").alias("bucket")
    )
    unresolved_buckets = (
        memberships.groupBy("bucket").agg(has_multiple_components()).where("is_split")
    )
    unresolved = join_aggregate(memberships, unresolved_buckets, "bucket", "left_semi")
    return unresolved.groupBy("id", "component", "hub").agg(
        F.collect_set("bucket").alias("buckets")
    )


def _with_largest_partner(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the members that could still match another component, with their ``size`` and maximum partner size.

    A match requires ``(100 + percent) * intersection >= percent * (size + partner's size)``, and the intersection
    is bounded by the number of the member's shingles that occur in other components.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            shingle_sets = minhash.shingle_sets(batch["text"])
            row_indices = np.repeat(
                np.arange(len(shingle_sets)),
                [len(shingles) for shingles in shingle_sets],
            )
            columns = [
                batch["id"].take(row_indices),
                batch["component"].take(row_indices),
                np.concatenate(shingle_sets).view(np.int64),
            ]
            yield pa.record_batch(columns, schema=_SHINGLES_SCHEMA)

    texts = candidates.join(prepare_join_side(members.select("id", "component")), "id")
    shingles = texts.select("id", "component", "text").mapInArrow(
        explode_shingles, from_arrow_schema(_SHINGLES_SCHEMA)
    )
    shared_shingles = (
        shingles.groupBy("shingle").agg(has_multiple_components()).where("is_split")
    )
    shared_counts = (
        join_aggregate(shingles, shared_shingles, "shingle", "left_semi")
        .groupBy("id")
        .agg(F.count("*").alias("shared"))
    )
    sizes = texts.select(
        "id", "size", F.ceil(F.col("size") / _SHINGLES_PER_SLOT).alias("places")
    )
    viable = shared_counts.join(sizes, "id").where(
        100 * F.col("shared") >= minhash.percent * F.col("size")
    )
    max_partner_size = F.expr(
        f"shared * {100 + minhash.percent} DIV {minhash.percent} - size"
    )
    return members.join(viable.withColumn("largest_partner", max_partner_size), "id")


def _assign_comparison_groups(members: DataFrame) -> DataFrame:
    """Return one row per member and comparison group in which it still needs to be compared.

    A bucket's group (``arena``) is the highest-ranked hub of its members. Overlapping buckets usually share
    that hub, so they are compared together.
    """
    memberships = members.withColumn("bucket", F.explode("buckets")).drop("buckets")
    bucket_stats = memberships.groupBy("bucket").agg(
        has_multiple_components(),
        F.min("size").alias("smallest"),
        F.max("hub")["id"].alias("arena"),
    )
    to_compare = join_aggregate(
        memberships, bucket_stats.where("is_split"), "bucket"
    ).where("smallest <= largest_partner")
    return to_compare.selectExpr(
        "arena AS group", "component AS party", "id", "component", "places"
    ).distinct()


def _compare(members: DataFrame, candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare the documents in each tile and return the verified edges between their components."""

    def iter_tile_sketches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, DocumentSketch]]:
        for batch in iter_chunks(batches):
            component_ids = batch["component"].to_pylist()
            signatures = batch["signature"].to_pylist()
            sketches = map(
                DocumentSketch,
                component_ids,
                signatures,
                minhash.shingle_sets(batch["text"]),
            )
            yield from zip(batch["tile"].to_pylist(), sketches)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            [sketch for _, sketch in rows]
            for _, rows in groupby(iter_tile_sketches(batches), key=lambda row: row[0])
        )
        for edges in batched(
            (edge for tile in tiles for edge in minhash.spanning_links(tile)),
            _EDGES_PER_BATCH,
        ):
            yield pa.record_batch(
                [list(endpoints) for endpoints in zip(*edges)], schema=_EDGES_SCHEMA
            )

    tile_docs = join_tile_documents(
        members, candidates.select("id", "signature", "text")
    )
    return materialize_in_chunks(
        tile_docs.mapInArrow(find_edges, from_arrow_schema(_EDGES_SCHEMA))
    )
