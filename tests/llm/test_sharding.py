import random
import zlib
from bisect import bisect_left
from collections import Counter
from itertools import pairwise, product

import pytest
from rimcast.llm.sharding import (
    read_shards,
    shard_by_curve,
    find_overlapping_shards,
    with_hilbert_index,
    write_shards,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, make_edge_case_rows
from tests.support import assert_same_rows, configured, make_df, collect_sorted_rows


def assert_balanced_contiguous_shards(sharded, n_shards):
    """Assert that shards differ in size by at most one row, have contiguous slots and are ordered by curve index."""
    assignments = sorted(collect_sorted_rows(sharded, "shard", "slot", "curve_index"))
    shard_sizes = Counter(shard for shard, _, _ in assignments)
    assert (
        max(shard_sizes.values()) - min(shard_sizes[shard] for shard in range(n_shards))
        <= 1
    )
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(shard_sizes[shard])
    ]
    assert [assignment[:2] for assignment in assignments] == expected_slots
    assert all(previous[2] <= current[2] for previous, current in pairwise(assignments))


@pytest.mark.parametrize("axes, bits", [("x", 4), ("xy", 4), ("xyz", 3), ("wxyz", 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, axes, bits):
    cells = list(product(range(1 << bits), repeat=len(axes)))
    grid_df = make_df(
        spark,
        dict.fromkeys(["cell", *axes], "bigint"),
        [(i, *cell) for i, cell in enumerate(cells)],
    )
    traversal = sorted(
        collect_sorted_rows(
            with_hilbert_index(grid_df, list(axes), bits, "index"), "index", "cell"
        )
    )
    assert [index for index, _ in traversal] == list(range(len(cells)))
    for (_, previous), (_, current) in pairwise(traversal):
        assert sum(abs(a - b) for a, b in zip(cells[previous], cells[current])) == 1


def reference_hilbert_index(x, y, grid_size):
    """Compute the 2D Hilbert index by the standard recursion: find the quadrant, reorient it and recurse."""
    if grid_size == 1:
        return 0
    half = grid_size // 2
    quadrant = [(0, 0), (0, 1), (1, 1), (1, 0)].index((x // half, y // half))
    x = x % half
    y = y % half
    reoriented = {0: (y, x), 3: (half - 1 - y, half - 1 - x)}.get(quadrant, (x, y))
    return quadrant * half**2 + reference_hilbert_index(*reoriented, half)


def test_shards_and_slots_match_reference_sort(spark):
    rng, n_shards, grid_size = random.Random(2), 7, 16
    rows = [
        (
            doc_id,
            "text",
            rng.choice([None, *"aabcdefg"]),
            "web",
            rng.choice([None, 5, rng.randrange(1000)]),
        )
        for doc_id in [None, *rng.sample(range(-500, 500), 300)]
    ]
    rows += rows[:1] * 150 + rows[1:9]

    def nulls_first(value):
        return (value is not None, value or 0)

    def bucket_by_rank(column_index):
        sorted_keys = sorted(nulls_first(row[column_index]) for row in rows)
        return [
            bisect_left(sorted_keys, nulls_first(row[column_index]))
            * grid_size
            // len(rows)
            for row in rows
        ]

    curve_indices = [
        reference_hilbert_index(x, y, grid_size)
        for x, y in zip(bucket_by_rank(2), bucket_by_rank(4))
    ]
    expected, shard_sizes = [], Counter()
    for rank, (curve_index, row) in enumerate(
        sorted(
            zip(curve_indices, rows),
            key=lambda pair: (pair[0], nulls_first(pair[1][0])),
        )
    ):
        shard = rank * n_shards // len(rows)
        expected.append((row[0], curve_index, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    sharded = shard_by_curve(
        documents(spark, rows), ["lang", "n_chars"], n_shards, bits=4
    )
    assert_same_rows(
        collect_sorted_rows(sharded, "doc_id", "curve_index", "shard", "slot"), expected
    )


def test_range_filter_on_either_dimension_prunes_shards(spark, tmp_path):
    points_df = spark.range(4096).selectExpr(
        "id AS doc_id", "'' AS text", "id % 64 AS x", "pow(id DIV 64, 3) AS y"
    )
    shard_dir = str(tmp_path / "shards")
    write_shards(points_df, shard_dir, ["x", "y"], 16)
    assert [
        len(find_overlapping_shards(spark, shard_dir, ranges))
        for ranges in ({"x": (0, 9)}, {"y": (0, 1e3)})
    ] == [4, 4]
    corner_ranges = {"x": (0, 9), "y": (0, 1e3)}
    assert len(find_overlapping_shards(spark, shard_dir, corner_ranges)) == 1
    assert collect_sorted_rows(
        read_shards(spark, shard_dir, corner_ranges), *points_df.columns
    ) == collect_sorted_rows(points_df.filter("x < 10 AND y <= 1e3"))
    assert read_shards(spark, shard_dir, {"x": (70, 80)}).isEmpty()


def test_sharding_of_edge_cases_and_skewed_rows_is_independent_of_partitioning(spark):
    skewed_rows = [(doc_id, "same", "en", "web", 4) for doc_id in range(100)]
    docs = documents(
        spark,
        make_edge_case_rows() + skewed_rows,
        extra=("shard", "SLOT", "_run", "_axis0", "value", "count", "a.b"),
    )
    sharded = shard_by_curve(docs, ["source", "lang", "n_chars"], 7).toArrow()
    assert_balanced_contiguous_shards(sharded, 7)
    assert collect_sorted_rows(
        sharded, *DOCUMENT_SCHEMA, "_run", "_axis0", "a.b"
    ) == collect_sorted_rows(docs, *DOCUMENT_SCHEMA, "_run", "_axis0", "a.b")
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(
            shard_by_curve(docs.repartition(5), ["source", "lang", "n_chars"], 7)
        ) == collect_sorted_rows(sharded)


def test_fewer_rows_than_shards(spark, tmp_path):
    assert_balanced_contiguous_shards(
        shard_by_curve(documents(spark, make_edge_case_rows()[:3]), ["n_chars"], 24), 24
    )
    assert write_shards(
        documents(spark, []), str(tmp_path / "none"), ["n_chars"], 24
    ).isEmpty()
    assert read_shards(spark, str(tmp_path / "none"), {"n_chars": (0, 9)}).isEmpty()
    with pytest.raises(ValueError, match="63 bits"):
        shard_by_curve(documents(spark, []), ["source", "lang"], 24, bits=32)
