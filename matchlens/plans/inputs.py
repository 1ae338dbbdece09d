"""Helpers that convert the tables in a data directory into inputs for file-based and streaming jobs."""

from pyspark.sql import SparkSession

from matchlens.sources.scratch import new_scratch_path
from matchlens.sources.season_files import SeasonArchive, unpack_files
from matchlens.sources.tables import load_table
from matchlens.streaming.inbox import Inbox, replay_feed, replay_files


def load_packed_archive(spark: SparkSession, data_dir: str) -> SeasonArchive:
    """Load the season archive directly from the ``season_files`` table."""
    return SeasonArchive.from_table(load_table(spark, data_dir, "season_files"))


def unpack_season_files(spark: SparkSession, data_dir: str) -> str:
    """Extract the season files to a new scratch directory and return its path."""
    return unpack_files(
        load_table(spark, data_dir, "season_files"),
        new_scratch_path(spark, "season-files"),
    )


def create_file_inbox(spark: SparkSession, data_dir: str) -> Inbox:
    """Replay the season files into a new inbox."""
    return replay_files(
        load_table(spark, data_dir, "season_files"),
        new_scratch_path(spark, "season-files"),
    )


def create_feed_inbox(spark: SparkSession, data_dir: str) -> Inbox:
    """Replay the stored result feed into a new inbox."""
    return replay_feed(
        load_table(spark, data_dir, "result_feed"), new_scratch_path(spark, "feed")
    )
