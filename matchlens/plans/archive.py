"""Queries on raw season files.

The ``season_files`` table stores a packed directory tree. Reports read the table directly; end-to-end jobs
expect a directory, so the table is first unpacked to scratch space for them.
"""

from pyspark.sql import DataFrame, SparkSession

from matchlens.jobs import archive as jobs
from matchlens.operators import archive
from matchlens.plans.inputs import load_packed_archive, unpack_season_files
from matchlens.schema import MATCH_COLUMNS
from matchlens.sources.folders import list_files
from matchlens.sources.scratch import new_scratch_path
from matchlens.sources.tables import load_table
from matchlens.sources.uniform_csv import (
    export_matches,
    export_seasons,
    read_exported_seasons,
    read_with_inferred_types,
)


def season_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all season files into one typed match table, using each file's own header and row order."""
    matches = jobs.load_archive(
        spark, unpack_season_files(spark, data_dir), new_scratch_path(spark, "archive")
    )
    return matches.select("path", "season", "match_seq", *MATCH_COLUMNS)


def archive_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from season files, via a persisted match table and its quarantine table."""
    return jobs.archive_training_table(
        spark, unpack_season_files(spark, data_dir), new_scratch_path(spark, "training")
    )


def season_baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the home-win and away-win rates of each complete season file, and the mean home-win rate."""
    return jobs.baseline_report(
        spark,
        unpack_season_files(spark, data_dir),
        new_scratch_path(spark, "baselines"),
    )


def season_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the season files recursively, in name order, with their labels and any label collisions."""
    return archive.list_season_files(
        list_files(spark, unpack_season_files(spark, data_dir))
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a merged schema for all season files, with each column's type, file count and value count."""
    return archive.infer_schema(load_packed_archive(spark, data_dir))


def csv_header_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: each distinct header, how many files use it and which jobs it is compatible with."""
    return archive.summarise_header_layouts(load_packed_archive(spark, data_dir))


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every malformed line with its location and error, since one line can decide whether a season is complete."""
    return archive.find_malformed_lines(load_packed_archive(spark, data_dir))


def season_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each season file's row and column counts, whether it is complete, and which complete files are widest."""
    return archive.summarise_file_shapes(load_packed_archive(spark, data_dir))


def season_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the match table as one ordered CSV file per season and read it back."""
    export_dir = new_scratch_path(spark, "export")
    export_seasons(load_table(spark, data_dir, "matches"), export_dir)
    return read_exported_seasons(spark, export_dir)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the matches as CSV files and read them back as one table with an inferred schema."""
    export_dir = new_scratch_path(spark, "export")
    export_matches(load_table(spark, data_dir, "matches"), export_dir)
    return read_with_inferred_types(spark, [export_dir])
