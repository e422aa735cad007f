"""The pipeline from input tables to the training table, shared by most jobs."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rimcast import schemas
from rimcast.models.inputs import fill_null_features
from rimcast.operators import defense, games, labels, rates, ratings
from rimcast.operators.relational import isin_null_safe, join_preferring_left
from rimcast.operators.statistics import standardize
from rimcast.runtime import broadcast_summary, materialize
from rimcast.settings import DEFAULTS, RATING_FEATURES, Settings
from rimcast.sources.exports import read_csv
from rimcast.sources.tables import read_parquet, read_table


@dataclass(frozen=True)
class League:
    """The input tables of a data directory and the DataFrames derived from them, each built at most once.

    ``given`` maps table names to DataFrames that override the directory's tables. It may also supply
    the cleaned game logs, which are otherwise derived. Intermediate outputs configured in
    ``settings.stored`` are read instead of being recomputed.
    """

    spark: SparkSession
    data_dir: str
    settings: Settings = DEFAULTS
    given: Mapping[str, DataFrame] = field(default_factory=dict)
    seasons: Collection[str] | None = None

    def __getitem__(self, table: schemas.Table) -> DataFrame:
        stored_paths = self.settings.stored
        if table.name in self.given:
            return self.given[table.name]
        if table is schemas.CLEANED_GAME_LOGS and stored_paths.cleaned_games:
            return read_parquet(self.spark, stored_paths.cleaned_games, table.columns)
        if table is schemas.CLEANED_GAME_LOGS:
            return games.clean_games(self[schemas.GAME_LOGS], self.settings.window)
        if table is schemas.SELECTIONS and stored_paths.selections:
            return read_csv(
                self.spark,
                stored_paths.selections,
                table.columns,
                schemas.LABEL_HEADERS,
                strict=True,
            ).dropna()
        if (
            table in (schemas.PLAYER_BOX_SCORES, schemas.TEAM_BOX_SCORES)
            and stored_paths.box_scores
        ):
            return read_table(self.spark, stored_paths.box_scores, table)
        return read_table(self.spark, self.data_dir, table)

    def limited_to(self, seasons: Collection[str]) -> "League":
        """Return a copy that derives only these seasons. Seasons are independent, so their results are unchanged."""
        return replace(self, seasons=seasons)

    @cached_property
    def aliases(self) -> DataFrame:
        return broadcast_summary(self[schemas.NAME_ALIASES])

    @cached_property
    def games(self) -> DataFrame:
        """Eligible games and the team each is attributed to, checkpointed for reuse unless precomputed."""
        cleaned_games = self._limit(self[schemas.CLEANED_GAME_LOGS])
        return cleaned_games if self._has_stored_games else materialize(cleaned_games)

    @cached_property
    def game_list(self) -> DataFrame:
        """``games`` deduplicated to one row per game, even when the window includes both teams."""
        return (
            games.first_logged(self.games)
            if self.settings.window.both_teams
            else self.games
        )

    @cached_property
    def game_seasons(self) -> DataFrame:
        """The season of every logged game, checkpointed so that Spark can split skewed partitions in a join."""
        return materialize(games.game_seasons(self[schemas.GAME_LOGS]))

    @cached_property
    def first_log_rows(self) -> DataFrame:
        """The first log row of each game, for loaders that need both its season and its eligibility."""
        return materialize(
            games.first_logged(
                self[schemas.GAME_LOGS].select(*schemas.CLEANED_GAME_LOGS.columns)
            )
        )

    @cached_property
    def filed_games(self) -> DataFrame:
        """Eligible games, each with the season of its first log row, which is the partition key of its box scores."""
        if self.settings.window.both_teams:
            return self.first_log_rows.join(self.games, "game_id", "left_semi")
        if self._has_stored_games:
            return self.games
        return self._limit(
            games.filter_games_in_window(self.first_log_rows, self.settings.window)
        )

    @cached_property
    def team_rates(self) -> DataFrame:
        return rates.team_rates(self[schemas.TEAM_BOX_SCORES], self.games)

    @cached_property
    def player_rates(self) -> DataFrame:
        return rates.player_rates(self[schemas.PLAYER_BOX_SCORES], self.games)

    @cached_property
    def teams(self) -> DataFrame:
        return ratings.build_team_seasons(
            self._limit(self[schemas.TEAM_TOTALS]), self.team_rates
        )

    @cached_property
    def team_context(self) -> DataFrame:
        return ratings.team_context(self.teams)

    @cached_property
    def rated_players(self) -> DataFrame:
        """Totals of the player-seasons that qualify for a rating, for jobs that do not need the rating itself."""
        return ratings.get_qualified_players(
            self._players, self.player_rates, self.teams.select(schemas.TEAM_SEASON)
        )

    @cached_property
    def rating_terms(self) -> DataFrame:
        return ratings.rating_terms(self._players, self.player_rates, self.team_context)

    def rated(self, *columns: str) -> DataFrame:
        """Return ``columns``, which must include ``season``, plus ``per`` and ``ws`` for each rated player-season."""
        return self.rated_among(self.player_rates, *columns)

    def rated_among(self, player_rates: DataFrame, *columns: str) -> DataFrame:
        """Compute ``rated`` from player box scores that the caller has already aggregated."""
        terms = ratings.rating_terms(self._players, player_rates, self.team_context)
        return ratings.with_per(terms.selectExpr(*columns, "aper", "ws")).selectExpr(
            *columns, "per", "ws"
        )

    @cached_property
    def features(self) -> DataFrame:
        stored_paths = self.settings.stored
        columns = schemas.FEATURE_COLUMNS
        if stored_paths.feature_table:
            return self._limit(
                read_csv(self.spark, stored_paths.feature_table, columns, strict=True)
            )
        if stored_paths.ratings:
            # Season is never null, so an empty CSV field represents an empty string.
            player_ratings = read_csv(
                self.spark, stored_paths.ratings, schemas.RATING_COLUMNS, strict=True
            ).fillna({"season": ""})
            players = join_preferring_left(
                self._players, self.player_rates, schemas.PLAYER_SEASON
            )
            return players.join(player_ratings, schemas.PLAYER_SEASON).select(*columns)
        return self.rated(*(name for name in columns if name not in RATING_FEATURES))

    @cached_property
    def defensive_features(self) -> DataFrame:
        points_allowed = defense.compute_points_allowed(
            self[schemas.GAME_LOGS], self.game_list
        )
        return defense.with_defense_features(
            self.features, self._players, self.team_rates, points_allowed
        )

    @cached_property
    def model_features(self) -> DataFrame:
        """``features`` plus any defensive features enabled in the model settings."""
        if self._further_features:
            return self.defensive_features.select(
                *schemas.FEATURE_COLUMNS, *self._further_features
            )
        return self.features

    def labelled(self, *columns: str) -> DataFrame:
        """Return the training rows with at least the keys, player name, ratings, label and ``columns``."""
        stored_paths = self.settings.stored
        if (
            stored_paths.training_table
            or stored_paths.feature_table
            or stored_paths.ratings
        ):
            return self.training
        player_ratings = self.rated(*schemas.PLAYER_SEASON, "player_name", *columns)
        return labels.label_by_name(player_ratings, self[schemas.SELECTIONS])

    @cached_property
    def training(self) -> DataFrame:
        if path := self.settings.stored.training_table:
            columns = (
                schemas.FEATURE_COLUMNS
                | self._further_features
                | {"season_year": "int", "selected": "int"}
            )
            return self._limit(
                read_csv(self.spark, path, columns, strict=True).fillna({"season": ""})
            )
        return labels.label_by_name(self.model_features, self[schemas.SELECTIONS])

    @cached_property
    def model_rows(self) -> DataFrame:
        """The training table, checkpointed for jobs that read it several times."""
        return materialize(self.training)

    @cached_property
    def standardized(self) -> DataFrame:
        """``model_rows`` with the z-score of each feature within its season."""
        features = self.settings.model.features
        return standardize(
            fill_null_features(self.model_rows, features), features, by="season"
        )

    @property
    def _has_stored_games(self) -> bool:
        return schemas.CLEANED_GAME_LOGS.name in self.given or bool(
            self.settings.stored.cleaned_games
        )

    @property
    def _further_features(self) -> dict[str, str]:
        return {
            name: dtype
            for name, dtype in schemas.DEFENSE_COLUMNS.items()
            if name in self.settings.model.features
        }

    @property
    def _players(self) -> DataFrame:
        return self._limit(self[schemas.PLAYER_TOTALS])

    def _limit(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.seasons is None
            else df.filter(isin_null_safe("season", self.seasons))
        )
