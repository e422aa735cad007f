import random

from pyspark.sql import functions as F

from rimcast.llm.columns import WORD_PATTERN, matches, split_words, text_or_empty
from tests.llm.corpus import documents, make_edge_case_rows, words_of
from tests.support import collect_sorted_rows


def test_splits_words_only_on_ascii_whitespace(spark):
    rng = random.Random(5)
    characters = "aé😀.\x00\x1c\x85\xa0 　 \t\n\x0b\x0c\r"
    rows = [
        (doc_id, "".join(rng.choices(characters, k=doc_id))) for doc_id in range(100)
    ] + make_edge_case_rows()
    result_df = documents(spark, rows).select(
        "text",
        split_words(text_or_empty()).alias("split"),
        matches(text_or_empty(), WORD_PATTERN).alias("matched"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).alias("counted"),
    )
    for text, split_tokens, matched_tokens, token_count in collect_sorted_rows(
        result_df
    ):
        assert split_tokens == matched_tokens == words_of(text) and token_count == len(
            split_tokens
        )
