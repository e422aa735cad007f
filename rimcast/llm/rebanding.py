"""Second-pass LSH banding for oversized document groups, using only the shingles that are not common to the group.

Pages generated from one template share most of their bands without being duplicates. Let the group's *core* be any
set of shingles, and a document's *changes* its symmetric difference with the core. Two documents differ in exactly
the shingles that their changes differ in, and a match at similarity ``t`` bounds that difference by
``(1 - t) / (1 + t)`` of their combined size. This gives each document a similarity lower bound, its *floor*: the
changes of two matching documents are at least as similar as the lower of their floors, while those of unrelated
pages barely overlap.

Trial bands on a sample estimate the random collision rate. From that, each group gets a minimum floor, enough rows
per band to keep false-positive pairs nearly linear, and enough bands to match the false-negative rate of the first
pass. Members below that floor are close to the core itself; they are still compared with every member of the other
components.
"""

import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rimcast.llm.batches import (
    to_bytes_array,
    iter_chunks,
    materialize_in_chunks,
    splitmix64,
)
from rimcast.llm.columns import seeded_uniform
from rimcast.llm.joins import HashScreen, join_by_digest, join_aggregate
from rimcast.llm.minhash import MinHash
from rimcast.llm.tiles import SEAT, compute_group_sizes, has_multiple_components
from rimcast.operators.relational import with_derived_columns, union_by_name
from rimcast.runtime import materialize

# The core is the shingles found in most of a few dozen sampled members. It and the trials affect cost, not matches.
_CORE_SAMPLE, _CORE_SHARE = 64, 0.5
_TRIAL_PLACES = 2048
_TRIAL_BANDS = 80
_MOST_ROWS = 16
_LOWEST_FLOOR, _HIGHEST_FLOOR = 5, 95
_DOCS_PER_BATCH = 64

# False-positive pair budget for a group of n members, and the cost in bucket keys of each pair over budget.
_PAIR_BUDGET = "4.5 * pow(n, 1.25)"
_KEYS_PER_EXCESS_PAIR = 50

# The trials and the bands use hash families that are independent of each other and of the first banding pass.
_TRIAL_FAMILY, _BAND_FAMILY = 1, 2

_MEMBER_FIELDS = dict.fromkeys(("id", "component", "places"), pa.int64())
_PROFILES_SCHEMA = pa.schema(
    _MEMBER_FIELDS
    | {
        "group": pa.int64(),
        "main": pa.int64(),
        "floor": pa.int32(),
        "changes": pa.binary(),
    }
)
_BANDED_SCHEMA = pa.schema(_MEMBER_FIELDS | {"buckets": pa.list_(pa.int64())})


def split_oversized_groups(
    assignments: DataFrame, documents: DataFrame, minhash: MinHash, block_docs: int
) -> DataFrame:
    """Split each group with more than one block outside its main component into groups that cover the same matches.

    In ``assignments``, ``party`` must equal ``component``. ``documents`` provides the ``text`` for every ``id``.
    """
    oversized = materialize(
        compute_group_sizes(assignments)
        .where(F.col("outer") > block_docs)
        .select("group", "main", "n_members")
    )
    if oversized.isEmpty():
        return assignments
    members = join_aggregate(assignments, oversized, "group").join(
        documents.select("id", "text"), "id"
    )
    profiles = materialize_in_chunks(_compute_profiles(materialize(members), minhash))
    planned = join_by_digest(profiles, _plan_bands(profiles, minhash), "group", "id")
    planned = materialize(
        planned.withColumn("is_banded", F.expr("(floor >= least_floor) IS TRUE"))
    )

    banded = materialize_in_chunks(
        _assign_band_buckets(planned.where("is_banded"), minhash)
    )
    buckets = banded.withColumns(
        {"group": F.explode("buckets"), "party": F.col("component")}
    ).select(*SEAT)
    multi_component_filter = HashScreen.of(
        buckets.groupBy("group").agg(has_multiple_components()).where("is_split"),
        F.col("group"),
    )
    candidates = multi_component_filter.passing(buckets, "group")
    return materialize(
        union_by_name(
            [
                join_aggregate(assignments, oversized, "group", "left_anti"),
                candidates,
                *_assign_unbanded_pairs(planned),
            ]
        )
    )


def _assign_unbanded_pairs(planned: DataFrame) -> list[DataFrame]:
    """Return group assignments covering the pairs in which at least one member is not banded."""
    is_banded = F.col("is_banded")
    is_main = F.col("component") == F.col("main")
    unbanded_outer_vs_all = planned.withColumn(
        "party", F.when(is_banded, F.col("main")).otherwise(F.col("component"))
    )
    unbanded_main_vs_banded = planned.where(is_main != is_banded).withColumns(
        {"group": F.xxhash64("group"), "party": is_banded.cast("long")}
    )
    return [df.select(*SEAT) for df in (unbanded_outer_vs_all, unbanded_main_vs_banded)]


def _compute_profiles(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each member's similarity ``floor``, in percent, and its ``changes`` relative to the group's core."""

    def compute_core(sample: pa.Table) -> pa.Table:
        shingle_sets = [
            doc_shingles
            for batch in iter_chunks(sample.to_batches())
            for doc_shingles in minhash.shingle_sets(batch["text"])
        ]
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        core = shingles[counts > _CORE_SHARE * len(shingle_sets)]
        return pa.table({"group": sample["group"][:1], "core": [core.tobytes()]})

    def profile_document(shingles: np.ndarray, core: bytes | None) -> tuple[int, bytes]:
        changes = np.setxor1d(
            shingles, np.frombuffer(core or b"", np.uint64), assume_unique=True
        )
        min_overlap = (
            len(changes)
            - len(shingles) * (100 - minhash.percent) / (100 + minhash.percent)
        ) / 2
        floor = (
            math.floor(100 * min_overlap / (len(changes) - min_overlap))
            if min_overlap > 0
            else 0
        )
        return min(floor, _HIGHEST_FLOOR), changes.astype(np.uint32).tobytes()

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            profiles = map(
                profile_document,
                minhash.shingle_sets(batch["text"]),
                to_bytes_array(batch["core"]),
            )
            passthrough_columns = batch.select(
                [*_MEMBER_FIELDS, "group", "main"]
            ).columns
            yield pa.record_batch(
                [*passthrough_columns, *map(list, zip(*profiles))],
                schema=_PROFILES_SCHEMA,
            )

    sampled = members.where(
        seeded_uniform("id", seed=minhash.seed) * F.col("n_members") < _CORE_SAMPLE
    ).select("group", "text")
    cores = sampled.groupBy("group").applyInArrow(
        compute_core, "group long, core binary"
    )
    return join_by_digest(members, cores, "group", "id").mapInArrow(
        profile_batches, from_arrow_schema(_PROFILES_SCHEMA)
    )


def _plan_bands(profiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Choose the ``least_floor`` and band counts for each group where banding saves more comparisons than it costs.

    ``short`` bands have ``rows`` MinHash values and ``long`` bands one more, so the cost scales smoothly.
    """
    eligible = profiles.where(F.col("floor") >= _LOWEST_FLOOR)
    collision_estimates = _estimate_collisions(eligible, minhash)

    def count_required_bands(fraction: Column, rows_per_band: Column) -> Column:
        return F.ceil(
            fraction
            * math.log(minhash.miss_probability)
            / F.log1p(-F.pow(F.col("floor") / 100, rows_per_band))
        )

    def sum_at_or_above_floor(member_count: Column) -> Column:
        return F.sum(member_count.cast("double")).over(
            Window.partitionBy("group").orderBy(F.desc("floor"))
        )

    counts_by_floor = eligible.groupBy("group", "floor").agg(
        sum_at_or_above_floor(F.count("*")).alias("n"),
        sum_at_or_above_floor(F.expr("count_if(component != main)")).alias("n_outer"),
    )
    long_fraction = F.col("long_percent") / 100
    rows_per_band = F.col("rows")
    plans = counts_by_floor.join(collision_estimates, "group").withColumn(
        "long_percent", F.expr("explode(sequence(0, 100, 2))")
    )
    formulas = {
        "least_floor": "floor",
        "pairs": "short * pairs_per_short + long * pairs_per_long",
        # Use double: with a low floor and long bands, the sum of the band counts can overflow a 64-bit integer.
        "work": "(double(short) + long) * n + pairs",
        "spared": "n_outer * (n - n_outer / 2)",
        "cost": f"work + {_KEYS_PER_EXCESS_PAIR} * (greatest(pairs - {_PAIR_BUDGET}, 0) - spared)",
    }
    plans = with_derived_columns(
        plans.withColumns(
            {
                "short": count_required_bands(1 - long_fraction, rows_per_band),
                "long": count_required_bands(long_fraction, rows_per_band + 1),
            }
        ),
        formulas,
    )
    best_plan = F.min(F.struct("cost", "least_floor", "rows", "short", "long")).alias(
        "best"
    )
    return (
        plans.where("work < spared")
        .groupBy("group")
        .agg(best_plan)
        .select("group", "best.*")
    )


def _estimate_collisions(profiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Estimate, per group, how many cross-component pairs collide in a band of ``rows`` or ``rows + 1`` values."""

    def count_colliding_pairs(buckets: np.ndarray) -> int:
        sizes = np.unique(buckets, return_counts=True)[1]
        return (sizes * (sizes - 1) // 2).sum()

    def run_trial_bands(sample: pa.Table) -> pa.Table:
        change_sets = (
            np.frombuffer(buffer, np.uint32) for buffer in sample["changes"].to_pylist()
        )
        buckets_by_length = np.array(
            [
                _hash_bands(changes, _TRIAL_BANDS, _MOST_ROWS, minhash, _TRIAL_FAMILY)
                for changes in change_sets
            ]
        ).T
        component_hashes = splitmix64(sample["component"].to_numpy().view(np.uint64))
        pair_counts = np.array(
            [
                count_colliding_pairs(buckets)
                - count_colliding_pairs(buckets + component_hashes)
                for buckets in buckets_by_length
            ]
        )
        pair_counts = (
            pair_counts / _TRIAL_BANDS * (sample["n"][0].as_py() / len(sample)) ** 2
        )
        key_columns = {
            "group": pa.repeat(sample["group"][0], _MOST_ROWS - 1),
            "rows": np.arange(1, _MOST_ROWS),
        }
        return pa.table(
            key_columns
            | {"pairs_per_short": pair_counts[:-1], "pairs_per_long": pair_counts[1:]}
        )

    totals = profiles.groupBy("group").agg(
        F.count("*").alias("n"), F.sum("places").alias("all_places")
    )
    sampled = join_aggregate(profiles, totals, "group").where(
        seeded_uniform("id", seed=0) * F.col("all_places") < _TRIAL_PLACES
    )
    schema = "group long, rows long, pairs_per_short double, pairs_per_long double"
    return sampled.groupBy("group").applyInArrow(run_trial_bands, schema)


def _assign_band_buckets(planned: DataFrame, minhash: MinHash) -> DataFrame:
    def with_buckets(member: dict) -> dict:
        changes = np.frombuffer(member["changes"], np.uint32)
        n_short = member["short"]
        prefix_hashes = _hash_bands(
            changes, n_short + member["long"], member["rows"] + 1, minhash, _BAND_FAMILY
        )
        bucket_keys = np.append(
            prefix_hashes[:n_short, -2], prefix_hashes[n_short:, -1]
        )
        return member | {
            "buckets": (bucket_keys ^ np.uint64(member["group"])).view(np.int64)
        }

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            with_buckets(member) for batch in batches for member in batch.to_pylist()
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), _BANDED_SCHEMA)
            for chunk in batched(members, _DOCS_PER_BATCH)
        )

    return planned.mapInArrow(assign_buckets, from_arrow_schema(_BANDED_SCHEMA))


def _hash_bands(
    shingles: np.ndarray,
    n_bands: int,
    rows_per_band: int,
    minhash: MinHash,
    family: int,
) -> np.ndarray:
    """Return, for each band, the bucket key of every prefix of its MinHash values."""
    signature = (
        minhash.minima(shingles, n_bands * rows_per_band, family)
        | np.arange(n_bands * rows_per_band, dtype=np.uint64) << 32
    )
    return splitmix64(signature).reshape(n_bands, rows_per_band).cumsum(axis=1)
