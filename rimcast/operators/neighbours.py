"""An exact k-nearest-neighbour join that avoids a cross join.

The space is partitioned, level by level, into boxes that hold a bounded number of candidates. A query first
searches the box that contains it, which gives an upper bound on its k-th distance, and then only the other
boxes whose candidates' bounds lie within that distance. Boxes are looked up by equi-joins. Within a box, the
same pruning is applied using a k-d tree built along its principal axes; see ``leaf_search``.

A query is shuffled once for every box that it searches. Box size, rather than box count, therefore grows with
the table, up to what a single task can hold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rimcast.functions.numbers import hash_uniform
from rimcast.operators.leaf_search import find_nearest_pairs
from rimcast.operators.relational import union_by_name, top_k_per_group
from rimcast.runtime import broadcast_summary, materialize
from rimcast.schemas import to_ddl

BOX_ROWS = 4096
MAX_BOX_ROWS = 1 << 19
QUERIES_PER_SALT_BUCKET = 2048

# Each level bisects a box recursively up to this depth, based on a sample of about this many points.
_SPLITS_PER_LEVEL = 6
_SAMPLE_ROWS = 8192

# Relative tolerance for rounding error in the distance to a box.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SearchSpace:
    """The columns that hold a point's coordinates, which must be finite, and its owner.

    Points with the same owner are never each other's neighbours.
    """

    axes: Sequence[str]
    owner: str

    @property
    def bounds(self) -> list[str]:
        """Column names for a box's bounds: all lower bounds (inclusive), followed by all upper bounds."""
        return [f"{side}_{axis}" for side in ("low", "high") for axis in self.axes]


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    space: SearchSpace,
    k: int,
    box_rows: int | None = None,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Find the ``k`` nearest candidates for each query by Euclidean distance; ties go to the lower owner.

    Owners must be unique among the queries. The result has the query's owner, the rank as ``place``,
    ``distance`` and the candidate's other columns prefixed with ``match_``. ``compared`` counts distance
    computations. ``box_rows`` sets the maximum number of candidates per box and does not affect the result.
    """
    boxed = _assign_root_box(_prune_duplicate_points(candidates, space, k))
    # Default to twice the box size that a single level of splits produces.
    box_rows = box_rows or min(
        max(2 * boxed.count() >> _SPLITS_PER_LEVEL, BOX_ROWS), MAX_BOX_ROWS
    )
    boxed, levels = _build_boxes(boxed, space, box_rows)
    queries_per_bucket = max(box_rows // 2, QUERIES_PER_SALT_BUCKET)
    root_queries = _assign_root_box(
        queries.select(space.owner, *space.axes, F.lit(np.inf).alias("radius"))
    )
    own_box_queries = _descend_tree(root_queries, levels, _box_contains_point(space))
    matches = _search(own_box_queries, boxed, space, k, queries_per_bucket, compared)
    if levels:
        matches = materialize(matches)
        # A query with fewer than k matches in its own box keeps its infinite radius and searches every box.
        bounds = matches.groupBy(space.owner).agg(
            F.when(F.count("*") == k, F.max("distance")).alias("bound")
        )
        bounded = own_box_queries.join(bounds, space.owner, "left").withColumn(
            "radius", F.least("radius", "bound")
        )
        range_queries = _assign_root_box(bounded.withColumnRenamed("box", "home"))
        visits = _descend_tree(
            range_queries,
            _compute_bounding_boxes(boxed, len(levels), space),
            _box_within_radius(space),
        )
        other_box_queries = visits.where("box != home").select(own_box_queries.columns)
        matches = union_by_name(
            [
                matches,
                _search(
                    other_box_queries, boxed, space, k, queries_per_bucket, compared
                ),
            ]
        )
    return top_k_per_group(matches, [space.owner], matches.columns[1:], k)


def _prune_duplicate_points(
    candidates: DataFrame, space: SearchSpace, k: int
) -> DataFrame:
    """Keep the first ``k + 1`` owners among candidates with identical coordinates; the rest can never be chosen."""
    rank = F.dense_rank().over(Window.partitionBy(*space.axes).orderBy(space.owner))
    return (
        candidates.withColumn("_rank", rank)
        .where(F.col("_rank") <= k + 1)
        .drop("_rank")
    )


def _assign_root_box(points: DataFrame) -> DataFrame:
    """Assign all points to the root box. Child boxes are named ``<box>/<part>``."""
    return materialize(points.withColumn("box", F.lit("")))


def _build_boxes(
    candidates: DataFrame, space: SearchSpace, box_rows: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the candidates with their ``box``, and one table per level listing the children of each split box."""

    def compute_child_boxes(sample: pd.DataFrame) -> pd.DataFrame:
        points = sample[list(space.axes)].to_numpy()
        # Aim well below the limit, so that sampling error rarely requires another level.
        target_size = 0.7 * box_rows * len(points) / sample["count"].iloc[0]
        bound = np.full(len(space.axes), np.inf)
        children = pd.DataFrame(
            _split_box(points, -bound, bound, target_size, _SPLITS_PER_LEVEL),
            columns=space.bounds,
        )
        return children.assign(cut_box=sample["box"].iloc[0], part=children.index)

    boxed = candidates
    levels = []
    oversized_stats = None
    while True:
        oversized = broadcast_summary(
            boxed.groupBy("box").count().where(F.col("count") > box_rows)
        )
        prev_stats = oversized_stats
        oversized_stats = tuple(oversized.agg(F.count("*"), F.sum("count")).first())
        # Duplicate points cannot be split, so also stop when a level makes no progress.
        if not oversized_stats[0] or oversized_stats == prev_stats:
            return boxed, levels
        is_sampled = (
            hash_uniform(len(levels), *candidates.drop("box").columns) * F.col("count")
            < _SAMPLE_ROWS
        )
        samples = (
            boxed.join(oversized, "box")
            .where(is_sampled)
            .select("box", "count", *space.axes)
            .groupBy("box")
        )
        level = samples.applyInPandas(
            compute_child_boxes,
            f"cut_box string, part int, {to_ddl(dict.fromkeys(space.bounds, 'double'))}",
        )
        levels.append(broadcast_summary(level))
        boxed = _descend_tree(boxed, levels[-1:], _box_contains_point(space))


def _split_box(
    points: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    target_size: float,
    depth: int,
) -> list[tuple]:
    """Recursively bisect a box along the axis with the best combination of spread and split balance."""
    if depth == 0 or len(points) <= target_size:
        return [(*low, *high)]
    median = np.quantile(points, 0.5, axis=0, method="lower")
    # Points equal to the median go to whichever side gives the more balanced split.
    thresholds = np.stack([median, np.nextafter(median, np.inf)])
    fraction_below = (points < thresholds[:, None]).mean(axis=1)
    scores = np.minimum(fraction_below, 1 - fraction_below) * points.std(axis=0)
    if not scores.any():
        return [(*low, *high)]
    side, axis = np.unravel_index(scores.argmax(), scores.shape)
    is_below = points[:, axis] < thresholds[side, axis]
    axis_mask = np.arange(len(low)) == axis
    return [
        *_split_box(
            points[is_below],
            low,
            np.where(axis_mask, thresholds[side], high),
            target_size,
            depth - 1,
        ),
        *_split_box(
            points[~is_below],
            np.where(axis_mask, thresholds[side], low),
            high,
            target_size,
            depth - 1,
        ),
    ]


def _compute_bounding_boxes(
    boxed: DataFrame, depth: int, space: SearchSpace
) -> list[DataFrame]:
    """Return one table per level with the minimum bounding box of the candidates in each child box."""
    lows = [F.min(axis).alias(f"low_{axis}") for axis in space.axes]
    highs = [F.max(axis).alias(f"high_{axis}") for axis in space.axes]

    def compute_level_bounds(level: int) -> DataFrame:
        group_keys = F.substring_index("box", "/", level).alias("cut_box"), F.get(
            F.split("box", "/"), level
        ).alias("part")
        return broadcast_summary(
            boxed.groupBy(*group_keys).agg(*lows, *highs).where("part IS NOT NULL")
        )

    return [compute_level_bounds(level) for level in range(1, depth + 1)]


def _descend_tree(
    placed: DataFrame, levels: Sequence[DataFrame], condition: Column
) -> DataFrame:
    """Route each point, level by level, to the children of its box that satisfy ``condition``."""
    for level in levels:
        joined = placed.join(
            level, (F.col("box") == F.col("cut_box")) & condition, "left"
        )
        placed = materialize(
            joined.withColumn("box", F.concat_ws("/", "box", "part")).select(
                placed.columns
            )
        )
    return placed


def _box_contains_point(space: SearchSpace) -> Column:
    return F.expr(
        " AND ".join(
            f"low_{axis} <= {axis} AND {axis} < high_{axis}" for axis in space.axes
        )
    )


def _box_within_radius(space: SearchSpace) -> Column:
    squared_gaps = (
        f"pow(greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0), 2)"
        for axis in space.axes
    )
    return F.expr(f"sqrt({' + '.join(squared_gaps)})") <= F.col("radius") * (
        1 + _ROUNDING_TOLERANCE
    )


def _search(
    visits: DataFrame,
    boxed: DataFrame,
    space: SearchSpace,
    k: int,
    lane_rows: int,
    compared: Accumulator | None,
) -> DataFrame:
    """Find each query's ``k`` nearest matches within its ``radius``, in every box it is routed to.

    To limit skew, a box with many queries is salted: its candidates are replicated to each salt bucket (``lane``).
    """
    axes, owner = list(space.axes), space.owner
    match_columns = [
        owner,
        *(name for name in boxed.columns if name not in (owner, "box", *axes)),
    ]

    def search_box(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        candidates = candidates.sort_values(match_columns)
        points, owners = (
            [pdf[name].to_numpy() for pdf in (queries, candidates)]
            for name in (axes, owner)
        )
        query_idx, match_idx, distance, n_compared = find_nearest_pairs(
            *points, tuple(owners), queries["radius"].to_numpy(), k
        )
        if compared is not None:
            compared.add(n_compared)
        matches = candidates[match_columns].iloc[match_idx].add_prefix("match_")
        return matches.assign(
            **{owner: queries[owner].to_numpy()[query_idx], "distance": distance}
        )

    bucket_counts = broadcast_summary(
        visits.groupBy("box").agg(F.ceil(F.count("*") / lane_rows).alias("lanes"))
    )
    salted_queries = visits.join(bucket_counts, "box").withColumn(
        "lane", F.pmod(F.xxhash64(owner), "lanes")
    )
    salted_candidates = boxed.join(bucket_counts, "box").withColumn(
        "lane", F.expr("explode(sequence(0L, lanes - 1))")
    )
    # The search is CPU-heavy for its data size, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # toDF assigns new attribute ids, avoiding ambiguous columns when both sides share lineage.
    salted_queries, salted_candidates = (
        df.toDF(*df.columns)
        .repartition(num_partitions, "box", "lane")
        .groupBy("box", "lane")
        for df in (salted_queries, salted_candidates)
    )
    dtypes = dict(boxed.dtypes)
    output_schema = {
        owner: dtypes[owner],
        "distance": "double",
        **{f"match_{name}": dtypes[name] for name in match_columns},
    }
    return salted_queries.cogroup(salted_candidates).applyInPandas(
        search_box, to_ddl(output_schema)
    )
