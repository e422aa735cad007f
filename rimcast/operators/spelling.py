"""An exact edit-distance join that uses blocking keys to avoid a cross join.

Each word is split into segments. Any ``d`` edits affect at most ``d`` segments, so the remaining
segments also appear in the other word, offset by the characters inserted or deleted.
Each side hashes the remaining segments into blocking keys, an equi-join on the key yields candidate
pairs, and Levenshtein distance verifies them. The number of keys per word is independent of its length.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# More intact segments make a blocking key more selective, at the cost of more keys per word.
INTACT_SEGMENTS = 4


def find_similar_spellings(
    probes: DataFrame, words: DataFrame, join_keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Return all distinct ``probe`` and ``word`` pairs at most ``max_distance`` (1 or more) edits apart.

    Only rows that match on ``join_keys`` are paired. ``probes`` should be the smaller side.
    """
    delta_range = range(-max_distance, max_distance + 1)
    length_deltas = [
        deltas
        for deltas in product(delta_range, repeat=max_distance)
        if sum(map(abs, deltas)) <= max_distance
    ]
    probe_hashes = _generate_blocking_keys(probes, "probe", join_keys, length_deltas)
    word_hashes = _generate_blocking_keys(
        words, "word", join_keys, [(0,) * max_distance]
    )
    candidates = probe_hashes.join(word_hashes, [*join_keys, "remainder"])
    scored = candidates.select(
        *join_keys,
        "probe",
        "word",
        F.levenshtein("probe", "word", max_distance).alias("distance"),
    )
    return scored.filter("distance >= 0").distinct()


def _generate_blocking_keys(
    df: DataFrame,
    column: str,
    join_keys: Sequence[str],
    length_deltas: Sequence[tuple[int, ...]],
) -> DataFrame:
    """Generate one blocking key per combination of edited segments and their possible length changes."""
    n_edited = len(length_deltas[0])
    n_segments = n_edited + INTACT_SEGMENTS
    variants = df.select(*join_keys, column).filter(F.isnotnull(column)).distinct()
    variants = variants.selectExpr(
        "*",
        f"explode({_nested_array_sql(length_deltas)}) AS growth",
        f"length({column}) AS size",
    )
    variants = variants.selectExpr(
        "*",
        f"explode({_nested_array_sql(combinations(range(n_segments), n_edited))}) AS damage",
    )

    def offset_sql(n_edits: int) -> str:
        return " + ".join(["0", *(f"growth[{index}]" for index in range(n_edits))])

    def boundary_sql(segment: str, n_edits: int) -> str:
        return f"int(({segment}) * {original_length} DIV {n_segments}) + {offset_sql(n_edits)}"

    original_length = f"bigint(size - ({offset_sql(n_edited)}))"
    starts = [
        "0",
        *(boundary_sql(f"damage[{index}] + 1", index + 1) for index in range(n_edited)),
    ]
    ends = [
        *(boundary_sql(f"damage[{index}]", index) for index in range(n_edited)),
        "size",
    ]
    substrings = ", ".join(
        f"substring({column}, {start} + 1, {end} - ({start}))"
        for start, end in zip(starts, ends)
    )
    return variants.selectExpr(
        *join_keys,
        column,
        f"xxhash64({original_length}, damage, {substrings}) AS remainder",
    )


def _nested_array_sql(lists) -> str:
    return (
        "array("
        + ", ".join(f"array({', '.join(map(str, values))})" for values in lists)
        + ")"
    )
