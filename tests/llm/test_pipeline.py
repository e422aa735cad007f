"""The injected low-quality documents, duplicates and benchmark passages are synthetic test data."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from rimcast.llm.mixing import cyclic_weights, plan_mix
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    ITEM_SCHEMA,
    documents,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import make_arrow_table, configured, collect_sorted_rows

QUESTION = generate_prose(30, seed=-1000)


def write_data_dir(data_dir, rows):
    data_dir.mkdir()
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA | {"kept": "string", "size": "string"}, rows),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(ITEM_SCHEMA, [(1, QUESTION), (None, None)]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    clean_rows = [
        (i, generate_prose(100 + i, seed=i), "en", "abc"[i % 3]) for i in range(60)
    ]
    low_quality_rows = [
        (100 + i, generate_prose(9, seed=i).upper().replace(" ", "!! ") * 20, "en", "a")
        for i in range(10)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1], "en", "a"),
        (201, clean_rows[1][1] + " One more sentence.", "en", "b"),
    ]
    contaminated_rows = [
        (300, f"{generate_prose(200, seed=300)}\n{QUESTION}", "en", "c")
    ]
    edge_case_rows = [
        *make_edge_case_rows(),
        *((400, generate_prose(150, seed), "en", "a") for seed in (401, 402, 403)),
    ]
    data_dir = write_data_dir(
        tmp_path / "data",
        clean_rows
        + low_quality_rows
        + duplicate_rows
        + contaminated_rows
        + edge_case_rows,
    )
    result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    *tables, _ = (
        pq.read_table(tmp_path / "out" / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        table.column_names == [*DOCUMENT_SCHEMA, "kept", "size"] for table in tables
    )
    filtered, deduplicated, decontaminated, mixed = (
        Counter(table["doc_id"].to_pylist()) for table in tables
    )
    assert decontaminated == Counter(
        [*range(60), None, 904, 905, 400, 400, 400]
    ) + Counter({906: filtered[906]})
    assert filtered[906] > 0
    assert deduplicated == decontaminated + Counter(
        [300]
    ) and filtered == deduplicated + Counter([200, 201, 905])
    assert (
        set(mixed) <= set(decontaminated)
        and max(Counter(collect_sorted_rows(tables[-1])).values()) == 3
    )
    assert (
        Counter(doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id"))
        == mixed
    )
    stored_bytes = sum(
        path.stat().st_size for path in (tmp_path / "out" / "tokens").glob("*.tokens")
    )
    assert stored_bytes == 2 * sum(
        count for (count,) in collect_sorted_rows(result_df, "n_tokens")
    )


def test_every_prefix_of_token_files_matches_target_proportions(spark, tmp_path):
    rows = [(i, generate_prose(99, seed=i), "en", "abc"[i % 3]) for i in range(240)]
    docs_df = documents(spark, rows)
    mix_path = str(tmp_path / "mix")
    corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path)).write.parquet(mix_path)
    with configured(spark, {"spark.sql.files.minPartitionNum": "3"}):
        token_index_df = corpus_pipeline.write_tokens(
            spark, spark.read.parquet(mix_path), str(tmp_path)
        )
    written_ids = [
        doc_id
        for _, doc_id in sorted(collect_sorted_rows(token_index_df, "start", "doc_id"))
    ]
    planned_df = plan_mix(docs_df, cyclic_weights(docs_df)).documents("position")
    assert written_ids == [
        doc_id
        for _, doc_id in sorted(collect_sorted_rows(planned_df, "position", "doc_id"))
    ]
    for length in range(len(written_ids)):
        source_counts = Counter(doc_id % 3 for doc_id in written_ids[:length])
        assert all(
            abs(source_counts[source] - length * (source + 1) / 6) <= 1
            for source in range(3)
        )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path / "data", [])).isEmpty()
