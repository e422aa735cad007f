"""Small synthetic corpora for the tests."""

import random
import re
import string

import duckdb
import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def documents(spark, rows, extra=()):
    """Build a documents DataFrame from tuples, which may omit trailing columns. Each ``extra`` column holds its own name."""
    records = [
        dict(zip(DOCUMENT_SCHEMA, row)) | {name: name for name in extra} for row in rows
    ]
    return make_df(spark, DOCUMENT_SCHEMA | dict.fromkeys(extra, "string"), records)


def make_edge_case_rows():
    """Return rows covering nulls in every column, blank texts, a very long text, duplicate rows and a duplicate id."""
    duplicate_row = (905, generate_prose(40, seed=905), "en", "web", 200)
    return [
        (None, None, None, None, None),
        (None, generate_prose(30, seed=900), "en", "web", 150),
        (901, None, "en", "web", None),
        (902, "", None, "web", 0),
        (903, " \t\n\x0b\x0c\r ", "de", None, 7),
        (904, generate_prose(60_000, seed=904), "en", "books", 400_000),
        duplicate_row,
        duplicate_row,
        (906, "Żółć 😀 naïve café", "pl", "web", 17),
        (906, generate_prose(25, seed=906), "en", "web", 120),
    ]


def generate_words(num_words, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randrange(2, 5)))
        for _ in range(num_words)
    ]


def generate_prose(num_words, seed):
    """Generate sentences and paragraphs of synthetic words mixed with English stop words."""
    rng, words = random.Random(seed), generate_words(num_words, seed)
    words = [
        rng.choice(["the", "of", "and", "to", "in"]) if rng.random() < 0.3 else word
        for word in words
    ]
    sentences = [
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def read_sample_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def run_corpus_sql(data_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
