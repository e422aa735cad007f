"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace, which in Java regexes includes the vertical tab.
WORD_PATTERN = r"\S+"


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(column_name), F.lit(""))


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, truncated to 128 bits."""
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_words(text: Column) -> Column:
    """Return all matches of ``WORD_PATTERN``. Splitting on a single character is about twice as fast as matching."""
    return F.array_remove(
        F.split(F.regexp_replace(text, r"[\t\n\x0B\f\r]", " "), " "), ""
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often the body references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: list, sql_type: str) -> Column:
    """Encode a nested or long array as a single literal."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it starts no Python workers on the executors."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def binary_search_floor(sorted_array: Column, length: int, value: Column) -> Column:
    """Binary-search an ascending array for the index of the last element <= ``value``, or 0 if there is none."""
    steps = F.lit([1 << bit for bit in reversed(range(max(length, 1).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index),
    )


def seeded_uniform(*columns: Column | str, seed: int) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the column values and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)
