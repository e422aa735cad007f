"""Per-row text statistics computed with built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rimcast.llm.columns import WORD_PATTERN, let

Measures = dict[str, Column]

REPEAT_WINDOW = 5


def build_measures(text: Column, words: Column) -> Measures:
    """Return the measure expressions by name, plus ``text`` and ``words``. Unused measures are never evaluated."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_repeat_words": _count_repeated_words(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_lines": F.size(lines),
        "n_dup_lines": let(lines, _count_duplicates),
    }
    return {"text": text, "words": words} | {
        name: count.cast("long") for name, count in counts.items()
    }


def _count_duplicates(values: Column) -> Column:
    """Count duplicate array elements, excluding the first occurrence of each."""
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any n-gram of length ``REPEAT_WINDOW`` that occurs more than once.

    As a fast path, distinct n-gram hashes rule out repeats in most texts. For the rest, the n-grams are
    sorted so that duplicates are adjacent.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_window(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (ngram["phrase"] == prev_ngram["phrase"]) | (
                ngram["phrase"] == next_ngram["phrase"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        widths = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                F.get(duplicate_starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(widths, F.lit(0), lambda total, width: total + width)

    def hash_windows(word_hashes: Column) -> Column:
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(word_hashes[start + i] for i in range(REPEAT_WINDOW))
            ),
        )

    ngram_hashes = let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", get_window(start)).alias("phrase"), start.alias("start")
        ),
    )
    has_repeats = F.when(
        F.size(words) > REPEAT_WINDOW, let(ngram_hashes, _count_duplicates) > 0
    )
    return F.when(
        has_repeats,
        let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words),
    ).otherwise(0)
