"""Tests that queries with a SQL equivalent match DuckDB's rows, columns and types on edge-case input."""

import pytest

from matchlens.plans import (
    archive,
    archive_sql,
    feed,
    feed_sql,
    seasons,
    seasons_sql,
    teams,
    teams_sql,
    training,
    training_sql,
)
from tests.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    archive.season_archive_load: archive_sql.SEASON_ARCHIVE_LOAD,
    archive.season_baseline_report: archive_sql.SEASON_BASELINE_REPORT,
    archive.season_file_listing: archive_sql.SEASON_FILE_LISTING,
    archive.csv_schema_inference: archive_sql.CSV_SCHEMA_INFERENCE,
    archive.csv_header_layouts: archive_sql.CSV_HEADER_LAYOUTS,
    archive.csv_bad_lines: archive_sql.CSV_BAD_LINES,
    archive.season_shapes: archive_sql.SEASON_SHAPES,
    archive.season_csv_export: archive_sql.SEASON_CSV_EXPORT,
    archive.csv_scan_inferred: archive_sql.CSV_SCAN_INFERRED,
    seasons.season_validation: seasons_sql.SEASON_VALIDATION,
    seasons.match_validation: seasons_sql.MATCH_VALIDATION,
    seasons.repeated_matches: seasons_sql.DUPLICATE_MATCHES,
    seasons.complete_season_matches: seasons_sql.COMPLETE_SEASON_MATCHES,
    seasons.match_weeks: seasons_sql.MATCH_WEEKS,
    seasons.season_first_last_matches: seasons_sql.SEASON_FIRST_LAST_MATCHES,
    seasons.season_teams: seasons_sql.SEASON_TEAMS,
    seasons.filter_matches: seasons_sql.HOME_WINS_OF_2022,
    seasons.team_home_goals: seasons_sql.TEAM_HOME_GOALS,
    seasons.home_goals_by_team: seasons_sql.HOME_GOALS_BY_TEAM,
    seasons.season_win_rates: seasons_sql.SEASON_WIN_RATES,
    seasons.league_win_rates: seasons_sql.LEAGUE_WIN_RATES,
    training.training_table: training_sql.TRAINING_TABLE,
    training.dataset_summary: training_sql.DATASET_SUMMARY,
    training.form_home_win_rates: training_sql.FORM_HOME_WIN_RATES,
    training.baseline_rule_metrics: training_sql.BASELINE_RULE_METRICS,
    training.minmax_goal_difference: training_sql.MINMAX_GOAL_DIFFERENCE,
    training.stratified_split: training_sql.STRATIFIED_SPLIT,
    training.design_matrix: training_sql.DESIGN_MATRIX,
    training.correlation_matrix: training_sql.CORRELATION_MATRIX,
    training.top_correlated_features: training_sql.TOP_CORRELATED_FEATURES,
    training.top_correlation_matrix: training_sql.TOP_CORRELATION_MATRIX,
    training.collinear_features: training_sql.COLLINEAR_FEATURES,
    teams.team_fixtures: teams_sql.TEAM_FIXTURES,
    teams.team_totals: teams_sql.TEAM_TOTALS,
    teams.scaled_team_profiles: teams_sql.SCALED_TEAM_PROFILES,
    teams.point_tier_silhouette: teams_sql.POINT_TIER_SILHOUETTE,
    teams.kmeans_fixed_start: teams_sql.KMEANS_FIXED_START,
    teams.assign_new_teams: teams_sql.ASSIGN_NEW_TEAMS,
    feed.merge_result_feed: feed_sql.MERGE_RESULT_FEED,
    feed.refresh_training_table: feed_sql.TRAINING_TABLE_CHANGES,
    feed.stream_season_files: archive_sql.LOAD_REPORT,
    feed.stream_current_results: feed_sql.CURRENT_RESULTS,
    feed.stream_team_totals: feed_sql.MERGED_TEAM_TOTALS,
    feed.stream_team_form: feed_sql.MERGED_TEAM_FORM,
    feed.stream_weekly_win_rates: feed_sql.WEEKLY_WIN_RATES,
    feed.stream_season_completion: feed_sql.SEASON_COMPLETION,
}


def name_of(query):
    return query.__name__


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY, ids=name_of)
def test_query_matches_sql(spark, awkward_dir, query):
    assert_matches_sql(
        query(spark, awkward_dir), REFERENCE_SQL_BY_QUERY[query], awkward_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        archive.season_archive_load,
        training.design_matrix,
        training.stratified_split,
        teams.kmeans_fixed_start,
    ],
    ids=name_of,
)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(
        query(spark, sample_dir), REFERENCE_SQL_BY_QUERY[query], sample_dir
    )


def test_archive_training_table_matches_sql_and_has_valid_keys(spark, awkward_dir):
    training_df = archive.archive_training_table(spark, awkward_dir)
    assert_matches_sql(
        training_df.drop("season_id", "line_no"),
        training_sql.ARCHIVE_TRAINING_ROWS,
        awkward_dir,
    )
    keys = training_df.toPandas().sort_values(["path", "match_seq"])
    assert (
        len(keys.drop_duplicates(["path", "season_id"]))
        == keys.path.nunique()
        == keys.season_id.nunique()
        == 3
    )
    assert (keys.groupby("path").line_no.diff().dropna() > 0).all()
