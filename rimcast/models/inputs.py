"""Null imputation for features and deterministic splits of the training table."""

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimcast.functions.calendar import season_end_year
from rimcast.functions.numbers import hash_uniform
from rimcast.schemas import PLAYER_SEASON
from rimcast.settings import COUNTING_FEATURES, ModelSettings

# Training uses one task per this many rows. Smaller inputs still get up to _MIN_TASKS, to keep a small machine busy.
_ROWS_PER_TASK = 250_000
_MIN_TASKS = 8
_MIN_ROWS_PER_TASK = 3_000


def fill_null_features(training: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast the features to double, fill nulls with 0, and record each row's null count in ``n_filled``."""
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in features)
    columns = [
        f"coalesce(double({name}), 0) AS {name}" if name in features else name
        for name in training.columns
    ]
    return training.selectExpr(*columns, f"{null_count_sql} AS n_filled")


def normalize_per_game(training: DataFrame) -> DataFrame:
    """Divide the counting features by the games played."""
    return training.withColumns(
        {name: F.expr(f"try_divide({name}, gp)") for name in COUNTING_FEATURES}
    )


def is_held_out(settings: ModelSettings) -> Column:
    return F.col("season") == settings.target_season


def is_past_season(settings: ModelSettings) -> Column:
    """Return whether a row is eligible for training: it is from neither the target season nor a later one."""
    is_later = season_end_year() > int(settings.target_season[:4]) + 1
    return ~is_held_out(settings) & ~is_later.eqNullSafe(True)


def with_split(training: DataFrame, settings: ModelSettings) -> DataFrame:
    """Add ``split_name``. A row's split depends only on its key and the seed, not on partitioning or row order.

    All seasons after the target season are assigned to ``test``.
    """
    is_train = is_past_season(settings) & (
        hash_uniform(settings.seed, *PLAYER_SEASON) < settings.train_share
    )
    return training.withColumn(
        "split_name",
        F.when(is_held_out(settings), "holdout")
        .when(is_train, "train")
        .otherwise("test"),
    )


def with_fold(training: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add a zero-based cross-validation ``fold``, keeping all of a player's seasons in the same fold."""
    return training.withColumn(
        "fold", F.floor(hash_uniform(seed, "player_id") * n_folds)
    )


def build_assembler(features: Iterable[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features")


def sample_training_rows(
    df: DataFrame, n_rows: int, settings: ModelSettings
) -> DataFrame:
    """Sample and partition up to ``max_training_rows`` of the ``n_rows`` player-seasons, using only key and seed."""
    max_rows = settings.max_training_rows
    sample_key = hash_uniform(settings.seed + 1, *PLAYER_SEASON)
    # Pre-filter to about twice the limit so that no task sorts many more rows than it keeps.
    sampled = (
        df.filter(sample_key * n_rows < 2 * max_rows)
        .orderBy(sample_key, *PLAYER_SEASON)
        .limit(max_rows)
    )
    return repartition_deterministically(sampled, min(n_rows, max_rows), min_tasks=1)


def repartition_deterministically(
    df: DataFrame, n_rows: int, min_tasks: int = _MIN_TASKS
) -> DataFrame:
    """Repartition player-seasons by key and sort each partition by key.

    Spark ML generates random numbers per partition, so training is only reproducible if partitioning and
    row order are independent of cluster size and task retries.
    """
    n_partitions = max(
        n_rows // _ROWS_PER_TASK, min(n_rows // _MIN_ROWS_PER_TASK, min_tasks), 1
    )
    return df.repartition(n_partitions, *PLAYER_SEASON).sortWithinPartitions(
        *PLAYER_SEASON
    )
