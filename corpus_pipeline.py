"""Convert raw documents to training token files: filter, deduplicate, decontaminate, mix and tokenize.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Each stage's output is written to Parquet and read
back by the next, so executor loss does not recompute earlier stages and intermediate results can be inspected.

All stages support texts of any length and empty DataFrames. Every stage except the last preserves the input
columns, regardless of their names, and leaves row values unchanged.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rimcast.llm.decontamination import drop_contaminated
from rimcast.llm.jobs import export_tokens, read_corpus_table
from rimcast.llm.mixing import cyclic_weights, plan_mix
from rimcast.llm.near_duplicates import drop_near_duplicates
from rimcast.llm.quality_classifier import fit_quality_scorer
from rimcast.runtime import resolve_output_dir
from rimcast.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents' weak labels and filter out low-quality documents.

    Rows whose text is null or has no words are dropped. Duplicate rows get the same prediction.
    """
    return fit_quality_scorer(docs).keep_good(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster.

    Rows with the same id and text are collapsed into one; unrelated texts are kept even if they share an id.
    Otherwise, rows with no words are never treated as duplicates. Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with benchmark passages.

    Each row is evaluated on its text alone. Null or empty text is treated as uncontaminated.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights 1, 2, 3, emitting one row per sample and at most three per document.

    Null is treated as a separate source, duplicate rows count separately, and texts with no words are excluded.
    Rows are returned in training order, where every prefix approximates the target proportions.
    """
    return plan_mix(docs, cyclic_weights(docs)).in_order()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location in them and the checksum of its token ids.

    All rows are written in their stored order, including those with null or duplicate ids.
    Null text is treated as an empty string.
    """
    return export_tokens(docs, output_dir, keep_order=True)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Writes ``<stage>.parquet`` for each stage, plus ``tokens``, to the output directory, which must be new.
    """
    output_path = resolve_output_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        run_stage = (
            partial(stage, output_dir=output_path) if stage is write_tokens else stage
        )
        run_stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}.parquet")
        docs = spark.read.parquet(f"{output_path}/{name}.parquet")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the stages' tables and the token files"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
