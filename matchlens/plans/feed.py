"""Queries that apply the result feed as a batch or replay it as a stream."""

from pyspark.sql import DataFrame, SparkSession

from matchlens.jobs import tables
from matchlens.plans.inputs import create_feed_inbox, create_file_inbox
from matchlens.plans.prediction import score_upcoming_matches
from matchlens.sources.scratch import new_scratch_path
from matchlens.sources.tables import load_table
from matchlens.streaming.feed import CurrentResults
from matchlens.streaming.monitors import (
    ForecastMonitor,
    SeasonCompletion,
    WeeklyWinRates,
)
from matchlens.streaming.season_files import SeasonFileLoader
from matchlens.streaming.teams import TeamClusters, TeamForm, TeamTotals


def merge_result_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match table after upserting new and corrected results and deleting withdrawn ones."""
    matches = load_table(spark, data_dir, "matches")
    feed = load_table(spark, data_dir, "result_feed")
    return tables.merge_results(matches, feed, new_scratch_path(spark, "merged"))


def refresh_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, refresh it from the result feed and return the changed rows."""
    matches = load_table(spark, data_dir, "matches")
    table_dir = new_scratch_path(spark, "training")
    tables.build_training_table(matches, table_dir)
    return tables.refresh_training_table(
        matches, load_table(spark, data_dir, "result_feed"), table_dir
    )


def stream_season_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each season file exactly once from a landing directory and return the load report."""
    return SeasonFileLoader(spark, new_scratch_path(spark, "loader")).run(
        create_file_inbox(spark, data_dir)
    )


def stream_current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result for each match in the feed, handling duplicates, late messages and withdrawals."""
    return CurrentResults(spark, new_scratch_path(spark, "results")).run(
        create_feed_inbox(spark, data_dir)
    )


def stream_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update all-time team totals as results, corrections and withdrawals arrive."""
    job = TeamTotals(
        spark, new_scratch_path(spark, "totals"), load_table(spark, data_dir, "matches")
    )
    return job.run(create_feed_inbox(spark, data_dir))


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each team's points, goal difference and form for the next forecast."""
    job = TeamForm(
        spark, new_scratch_path(spark, "form"), load_table(spark, data_dir, "matches")
    )
    return job.run(create_feed_inbox(spark, data_dir))


def stream_team_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the cluster centroids as results arrive and flag the teams that change cluster."""
    job = TeamClusters(
        spark,
        new_scratch_path(spark, "clusters"),
        load_table(spark, data_dir, "matches"),
    )
    return job.run(create_feed_inbox(spark, data_dir))


def stream_weekly_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline home and away win rates from the feed, grouped by the calendar week of the match."""
    return WeeklyWinRates(spark, new_scratch_path(spark, "weeks")).run(
        create_feed_inbox(spark, data_dir)
    )


def stream_season_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which seasons become complete (exactly 380 rows) or incomplete as the feed is applied."""
    job = SeasonCompletion(
        spark,
        new_scratch_path(spark, "completion"),
        load_table(spark, data_dir, "matches"),
    )
    return job.run(create_feed_inbox(spark, data_dir))


def stream_forecast_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored forecasts against incoming results, per season."""
    fixtures = load_table(spark, data_dir, "upcoming_matches")
    forecasts = fixtures.join(score_upcoming_matches(spark, data_dir), "fixture_id")
    return ForecastMonitor(spark, new_scratch_path(spark, "monitor"), forecasts).run(
        create_feed_inbox(spark, data_dir)
    )
