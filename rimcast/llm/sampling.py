"""Sampling of distinct texts, with a sample size that is unaffected by blank and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.llm.columns import WORD_PATTERN, seeded_uniform, text_or_empty
from rimcast.runtime import materialize

# Oversample to allow for distinct-count error and sampling variance, so that one scan nearly always suffices.
_SPARE_SHARE, _SPARE_TEXTS = 0.2, 50


def sample_distinct_texts(docs: DataFrame, size: int, seed: int = 0) -> DataFrame:
    """Return a bottom-k sample: of the distinct texts that contain words, the ``size`` with the lowest seeded hash.

    The result has the ``text`` and its hash, ``lot``. If there are fewer texts, all are returned. Duplicates,
    nulls, blanks, row order and partitioning do not affect the result. The hash threshold is derived from an
    approximate distinct count, so little more than the sample is shuffled.
    """
    texts = docs.select(text_or_empty().alias("text")).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    texts = texts.withColumn("lot", seeded_uniform("text", seed=seed))
    (approx_count,) = texts.agg(F.approx_count_distinct("lot")).first()
    threshold = (size * (1 + _SPARE_SHARE) + _SPARE_TEXTS) / max(approx_count, 1)
    while (
        candidates := materialize(texts.filter(F.col("lot") < threshold).distinct())
    ).count() < size and threshold < 1:
        threshold *= 2
    (max_hash,) = (
        candidates.select("lot").orderBy("lot").limit(size).agg(F.max("lot")).first()
    )
    return candidates.filter(F.col("lot") <= F.lit(max_hash))
