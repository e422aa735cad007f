"""Test every job that can be expressed in SQL against its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rimcast.plans import (
    audits,
    audits_sql,
    exchange,
    exchange_sql,
    features,
    features_sql,
    games,
    games_sql,
    handover,
    handover_sql,
    ingest,
    ingest_sql,
    labels,
    labels_sql,
    maintenance,
    maintenance_sql,
    ratings,
    ratings_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    ingest.season_ingest: ingest_sql.SEASON_INGEST,
    ingest.box_payload_rows: ingest_sql.BOX_PAYLOAD_ROWS,
    ingest.payload_rejects: ingest_sql.PAYLOAD_REJECTS,
    ingest.payload_header_drift: ingest_sql.PAYLOAD_HEADER_DRIFT,
    ingest.feed_extra_columns: ingest_sql.FEED_EXTRA_COLUMNS,
    handover.raw_table_handover: handover_sql.RAW_TABLE_HANDOVER,
    handover.relabel_stored_features: handover_sql.RELABELLED_FEATURES,
    games.clean_game_logs: games_sql.CLEAN_GAME_LOGS,
    games.pending_games: games_sql.PENDING_GAMES,
    games.team_season_rates: games_sql.TEAM_SEASON_RATES,
    games.player_season_sums: games_sql.PLAYER_SEASON_SUMS,
    games.player_season_rates: games_sql.PLAYER_SEASON_RATES,
    ratings.player_ratings: ratings_sql.PLAYER_RATINGS,
    ratings.league_constants: ratings_sql.LEAGUE_CONSTANTS,
    ratings.unadjusted_per: ratings_sql.UNADJUSTED_PER,
    ratings.player_efficiency: ratings_sql.PLAYER_EFFICIENCY,
    ratings.minutes_weighted_per: ratings_sql.MINUTES_WEIGHTED_PER,
    ratings.possession_parts: ratings_sql.POSSESSION_PARTS,
    ratings.points_produced: ratings_sql.POINTS_PRODUCED,
    ratings.total_possessions: ratings_sql.TOTAL_POSSESSIONS,
    ratings.win_shares: ratings_sql.WIN_SHARES,
    ratings.ratings_all_games: ratings_sql.RATINGS_ALL_GAMES,
    labels.selection_labels: labels_sql.SELECTION_LABELS,
    labels.roster_names: labels_sql.ROSTER_NAMES,
    labels.did_not_play_names: labels_sql.DID_NOT_PLAY_NAMES,
    labels.roster_page_audit: labels_sql.ROSTER_PAGE_AUDIT,
    labels.player_name_keys: labels_sql.PLAYER_NAME_KEYS,
    labels.appearance_leaderboard: labels_sql.APPEARANCE_LEADERBOARD,
    labels.unmatched_labels: labels_sql.UNMATCHED_LABELS,
    labels.label_name_suggestions: labels_sql.LABEL_NAME_SUGGESTIONS,
    labels.label_link_audit: labels_sql.LABEL_LINK_AUDIT,
    labels.namesake_collisions: labels_sql.NAMESAKE_COLLISIONS,
    features.feature_table: features_sql.FEATURE_TABLE,
    features.defensive_features: features_sql.DEFENSIVE_FEATURES,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.training_table: features_sql.TRAINING_TABLE,
    features.training_table_folded_names: features_sql.TRAINING_TABLE_FOLDED_NAMES,
    features.feature_vectors: features_sql.FEATURE_VECTORS,
    features.standardized_features: features_sql.STANDARDIZED_FEATURES,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS,
    features.selection_feature_profile: features_sql.SELECTION_FEATURE_PROFILE,
    features.rule_baseline_metrics: features_sql.RULE_BASELINE_METRICS,
    reports.season_leaders: reports_sql.SEASON_LEADERS,
    reports.career_summary: reports_sql.CAREER_SUMMARY,
    reports.season_over_season: reports_sql.SEASON_OVER_SEASON,
    reports.team_win_shares: reports_sql.TEAM_WIN_SHARES,
    reports.player_rolling_form: reports_sql.PLAYER_ROLLING_FORM,
    reports.player_team_stints: reports_sql.PLAYER_TEAM_STINTS,
    audits.input_validation: audits_sql.INPUT_VALIDATION,
    audits.game_log_anomalies: audits_sql.GAME_LOG_ANOMALIES,
    audits.box_score_coverage: audits_sql.BOX_SCORE_COVERAGE,
    audits.rating_exclusions: audits_sql.RATING_EXCLUSIONS,
    audits.totals_reconciliation: audits_sql.TOTALS_RECONCILIATION,
    audits.season_calendar: audits_sql.SEASON_CALENDAR,
    exchange.csv_import: exchange_sql.CSV_IMPORT,
    exchange.csv_rejects: exchange_sql.CSV_REJECTS,
    exchange.csv_type_inference: exchange_sql.CSV_TYPE_INFERENCE,
    exchange.csv_export: exchange_sql.CSV_EXPORT,
    exchange.csv_export_indexed: exchange_sql.CSV_EXPORT_INDEXED,
    exchange.ratings_from_csv: exchange_sql.RATINGS_FROM_CSV,
    maintenance.box_score_load: maintenance_sql.BOX_SCORE_LOAD,
    maintenance.box_score_reload: maintenance_sql.BOX_SCORE_RELOAD,
    maintenance.box_score_compaction: maintenance_sql.BOX_SCORE_COMPACTION,
    maintenance.box_score_corrections: maintenance_sql.BOX_SCORE_CORRECTIONS,
    maintenance.player_totals_upsert: maintenance_sql.PLAYER_TOTALS_UPSERT,
    maintenance.player_totals_history: maintenance_sql.PLAYER_TOTALS_HISTORY,
    maintenance.game_log_append: maintenance_sql.GAME_LOG_APPEND,
    maintenance.ratings_refresh: maintenance_sql.RATINGS_REFRESH,
    streams.checkpointed_box_load: maintenance_sql.FIRST_FETCHED_BOX_SCORES,
    streams.stream_clean_game_logs: games_sql.CLEAN_GAME_LOGS,
    streams.stream_player_season_rates: streams_sql.DEDUPLICATED_PLAYER_RATES,
    streams.stream_fetch_health: streams_sql.HOURLY_FETCH_HEALTH,
    streams.stream_selection_counts: streams_sql.ROSTER_PAGE_APPEARANCES,
    streams.stream_team_totals_upsert: streams_sql.MERGED_TEAM_TOTALS,
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, as one job leaves most cores idle on tables this small."""

    def assert_job_matches_sql(job, input_dir):
        assert_matches_sql(job(spark, input_dir), input_dir, EXPECTED_SQL_BY_JOB[job])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            assert_job_matches_sql, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
