"""Test scoring of player-seasons supplied as many small files."""

from pathlib import Path

import numpy as np
from rimcast.plans import exchange_sql, handover
from tests import awkward
from tests.support import collect_sorted_rows, run_sql, write_tables


def test_small_input_files_are_compacted_and_scored(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    small_files = [
        (10_000 + i, "team_box_scores", f"GAME_ID,TEAM_ID\nx{i},1")
        for i in range(10 * parallelism)
    ]
    data_dir = write_tables(
        tmp_path / "data", {"csv_files": [*awkward.tables()["csv_files"], *small_files]}
    )
    scored_df = handover.score_supplied_seasons(spark, data_dir, str(tmp_path / "out"))
    expected = collect_sorted_rows(
        run_sql(data_dir, exchange_sql.RATINGS_FROM_CSV), "player_id", "season"
    )
    assert (
        expected and collect_sorted_rows(scored_df, "player_id", "season") == expected
    )
    assert (
        len(list((tmp_path / "out" / "delivered").rglob("part-*"))) <= 5 * parallelism
    )
