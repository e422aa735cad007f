"""User-configurable job settings."""

from dataclasses import dataclass, replace

# The model's features, in order: seven season totals, three mean rates from the box scores, and two ratings.
FEATURES = (
    "pts",
    "reb",
    "ast",
    "stl",
    "blk",
    "tov",
    "fg3m",
    "ts_pct",
    "usg_pct",
    "pie",
    "per",
    "ws",
)
COUNTING_FEATURES = FEATURES[:7]
RATE_FEATURES = FEATURES[7:10]
RATING_FEATURES = FEATURES[10:]


@dataclass(frozen=True)
class SeasonRange:
    """The inclusive range of seasons to ingest, and the season segment that totals cover."""

    first_season: str = "1996-97"
    last_season: str = "2022-23"
    segment: str = "Pre All-Star"

    @property
    def years(self) -> range:
        """The calendar years in which the seasons end."""
        return range(int(self.first_season[:4]) + 1, int(self.last_season[:4]) + 2)

    @property
    def labels(self) -> list[str]:
        return [f"{year - 1}-{year % 100:02d}" for year in self.years]


@dataclass(frozen=True)
class GameWindow:
    """Calendar year and month filters that determine which games are eligible.

    A game is attributed only to its first-logged team, unless ``both_teams`` is set.
    """

    first_year: int = 1996
    last_year: int = 2022
    months: tuple[int, ...] = (10, 11, 12, 1, 2)
    both_teams: bool = False


@dataclass(frozen=True)
class LabelYears:
    """The years that had an all-star selection. Both bounds are inclusive."""

    first_label_year: int = 1996
    last_label_year: int = 2023
    skipped_years: tuple[int, ...] = (1999,)

    @property
    def years(self) -> list[int]:
        all_years = range(self.first_label_year, self.last_label_year + 1)
        return [year for year in all_years if year not in self.skipped_years]


@dataclass(frozen=True)
class ModelSettings:
    """The target season, model features and random forest hyperparameters.

    Training uses at most ``max_training_rows`` labelled rows, sampled deterministically by key and seed.
    This bounds model size and training cost. All rows are still scored.
    """

    target_season: str = "2022-23"
    features: tuple[str, ...] = FEATURES
    seed: int = 42
    train_share: float = 0.8
    trees: int = 100
    max_depth: int = 30
    features_per_split: int = 3
    bins: int = 64
    max_training_rows: int = 100_000


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch sizing and bucketing for streaming jobs.

    A micro-batch reads at most ``files_per_batch`` files. Historical data that must be replayed in order is written
    to files of about ``rows_per_file`` rows. Results are partitioned by key into ``buckets`` directories, each
    scanned and compacted independently. For a large table, increase the bucket count before the first run.
    """

    files_per_batch: int = 1000
    rows_per_file: int = 20_000
    buckets: int = 8


@dataclass(frozen=True)
class StoredStages:
    """Outputs of previous jobs to load instead of recomputing or retraining.

    Each value is the path its job wrote, such as ``training_table.csv`` or ``selection_forest`` in an output
    directory. ``box_scores`` is the directory containing both box score tables.
    """

    cleaned_games: str | None = None
    box_scores: str | None = None
    ratings: str | None = None
    feature_table: str | None = None
    selections: str | None = None
    training_table: str | None = None
    forest: str | None = None


@dataclass(frozen=True)
class Settings:
    seasons: SeasonRange = SeasonRange()
    window: GameWindow = GameWindow()
    labels: LabelYears = LabelYears()
    model: ModelSettings = ModelSettings()
    streams: StreamSettings = StreamSettings()
    stored: StoredStages = StoredStages()

    def starting_from(self, **paths: str) -> "Settings":
        """Return a copy of these settings with the given ``StoredStages`` paths set."""
        return replace(self, stored=replace(self.stored, **paths))


DEFAULTS = Settings()
