"""Benchmark decontamination: find benchmark passages in training documents and remove the passages or documents.

Each sliding window of document words is hashed and probed against a broadcast set of benchmark window
hashes, or a Bloom filter for large benchmarks. The few candidates are then verified by exact match.
Only built-in Spark functions are used. No text is shuffled if the hits are small enough to broadcast;
otherwise, only rows that may have a hit are shuffled.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.llm.columns import (
    let,
    matches,
    text_digest,
    text_or_empty,
    unique_column_name,
)
from rimcast.llm.joins import HashScreen, join_by_digest, prepare_join_side

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

# All non-alphanumeric ASCII. Java regexes use a lookup table for single characters, but test ranges one by one.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Annotate each document with its overlap with the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or all words of a shorter item. The added columns are:

    - ``n_words`` and ``n_hit``: the word count, and the number of words covered by a matching window;
    - ``hit_spans``: the covered words as 0-based, end-exclusive ranges of word positions;
    - ``item_ids``: the IDs of the matching items, as sorted strings;
    - ``contaminated``: whether ``n_hit`` is nonzero and at least ``min_hit_percent`` percent of the words.

    Each row's result depends only on its text, so IDs may be null or duplicated, and duplicate rows are kept.
    Null or empty text has no words in either table. An item with a null ID still matches but is not listed.
    Texts are never truncated. With an empty benchmark, every document is clean.
    """
    digest_col = unique_column_name(docs, "digest")
    summary_col = unique_column_name(docs, "found")
    hits = _find_verified_hits(docs, benchmark, window_words)
    raw_spans = F.collect_set(F.struct("start", "end"))
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    summary = F.struct(
        _merge_spans(raw_spans).alias("spans"),
        item_ids.alias("item_ids"),
        F.max("size").alias("size"),
    )
    hits_by_digest = hits.groupBy(F.col("digest").alias(digest_col)).agg(
        summary.alias(summary_col)
    )
    spans = F.coalesce(F.col(summary_col)["spans"], F.array())
    # Count words before the join so the text column can be pruned when the caller selects only the counts.
    n_words = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    with_counts = docs.withColumns({"n_words": n_words, digest_col: text_digest()})
    marked = join_by_digest(
        with_counts, hits_by_digest, digest_col, "doc_id"
    ).withColumns(
        {
            "n_hit": F.aggregate(
                spans,
                F.lit(0).cast("long"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
            "hit_spans": spans,
            "item_ids": F.coalesce(F.col(summary_col)["item_ids"], F.array()),
        }
    )
    # Use the word count from the hit summary so filtering on this flag need not count words in clean texts.
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col(summary_col)["size"]
    )
    return marked.withColumn("contaminated", is_contaminated).drop(
        digest_col, summary_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``mark_contamination`` flags as contaminated, leaving the rest unchanged."""
    marked = mark_contamination(
        _pack_rows(docs), benchmark, window_words, min_hit_percent
    )
    return marked.filter(~F.col("contaminated")).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every matched word and its trailing separators from the text, keeping all rows of ``docs``.

    The remaining text keeps its case and punctuation, and null text stays null.
    """
    marked = mark_contamination(_pack_rows(docs), benchmark, window_words)

    def drop_matched_tokens(tokens: Column) -> Column:
        gaps = _gaps_between(F.col("hit_spans"), F.size(tokens))
        return F.flatten(
            F.transform(
                gaps,
                lambda gap: F.slice(
                    tokens, gap["start"] + 1, gap["end"] - gap["start"]
                ),
            )
        )

    leading_separators = F.regexp_extract(text_or_empty(), f"^[{_SEPARATORS}]*", 0)
    cleaned_text = F.concat_ws(
        "",
        leading_separators,
        let(
            matches(text_or_empty(), f"{_WORD_PATTERN}[{_SEPARATORS}]*"),
            drop_matched_tokens,
        ),
    )
    text = F.when(F.col("n_hit") > 0, cleaned_text).otherwise(F.col("text"))
    return marked.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the ID, the text and a ``row`` struct that keeps the input columns from being overwritten."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return each benchmark window match: the text's ``digest`` and ``size``, ``start``, ``end`` and ``item_ids``.

    Short items are first matched on a prefix as long as the shortest item, so each position in a
    text is probed at most twice, regardless of the number of distinct item lengths.
    """
    items = _with_words(
        benchmark, F.col("item_id").cast("string").alias("item_id")
    ).filter(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    length = F.col("length")
    windows = _explode_windows(items)
    is_short = length < window_words
    (short_lengths,) = (
        items.filter(is_short).agg(F.sort_array(F.collect_set(length))).first()
    )
    prefixes = _with_window_hash(
        windows.filter(is_short), F.lit(min(short_lengths, default=window_words))
    )
    prefilter = HashScreen.of(windows.unionByName(prefixes), F.col("hash")).passing
    benchmark_phrases = prepare_join_side(
        windows.groupBy(_window_phrase()).agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
    )

    texts = _with_words(docs, text_digest().alias("digest"))
    prefix_hits = prefilter(
        _explode_windows(
            texts.withColumn(
                "length", F.explode(F.lit([window_words, *short_lengths[:1]]))
            )
        )
    )
    full_lengths = F.when(is_short, F.lit(short_lengths).cast("array<int>")).otherwise(
        F.array(length)
    )
    full_windows = _with_window_hash(prefix_hits, F.explode(full_lengths)).withColumn(
        "end", F.col("start") + length
    )
    n_words = F.size("words").cast("long")
    candidates = prefilter(full_windows.filter(F.col("end") <= n_words)).select(
        "digest", n_words.alias("size"), "start", "end", _window_phrase()
    )
    return candidates.join(benchmark_phrases, "phrase").drop("phrase")


def _with_words(df: DataFrame, key: Column) -> DataFrame:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = df.select(key, matches(lowercased, _WORD_PATTERN).alias("words"))
    return tokenized.withColumn(
        "word_hashes", F.transform("words", lambda word: F.xxhash64(word))
    )


def _explode_windows(texts: DataFrame) -> DataFrame:
    """Return one row per sliding window of ``length`` words, with its ``start`` and ``hash``."""
    last_start = F.size("words") - F.col("length")
    return _with_window_hash(
        texts.withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        ),
        F.col("length"),
    )


def _with_window_hash(windows: DataFrame, length: Column) -> DataFrame:
    """Set each window's ``length`` and compute the corresponding ``hash``."""
    word_hashes = F.slice("word_hashes", F.col("start") + 1, F.col("length"))
    return windows.withColumn("length", length).withColumn(
        "hash", F.xxhash64(word_hashes)
    )


def _window_phrase() -> Column:
    return F.concat_ws(
        " ", F.slice("words", F.col("start") + 1, F.col("length"))
    ).alias("phrase")


def _gaps_between(spans: Column, end: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint (``start``, ``end``) spans."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], end)
    return F.zip_with(
        starts,
        ends,
        lambda gap_start, gap_end: F.struct(
            gap_start.alias("start"), gap_end.alias("end")
        ),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans (``start``, exclusive ``end``) into sorted, disjoint spans."""

    def merge(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_bounds = F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return let(sorted_bounds, lambda bounds: merge(bounds[0], bounds[1]))
