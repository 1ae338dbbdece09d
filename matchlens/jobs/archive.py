"""Jobs that load a directory tree of season files and report on the seasons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from matchlens.functions.csv_text import extract_season_label
from matchlens.jobs.console import show
from matchlens.jobs.tables import build_training_table, quarantine_matches
from matchlens.operators.season_stats import baseline_win_rates, season_win_rates
from matchlens.schema import MATCH_KEY, STANDARD_LEAGUE, LeagueFormat
from matchlens.session import run_concurrently
from matchlens.sources.scratch import materialize
from matchlens.sources.season_files import SeasonArchive
from matchlens.sources.store import publish, publish_tables


def load_archive(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load all season files into one typed table, preserving file order and quarantining malformed lines.

    Publishes ``matches`` and the quarantine table ``rejected_lines`` in one pass, and returns ``matches``. Both use
    the key that the table jobs expect: a ``season_id`` per file and the ``line_no`` within it. Valid lines have
    their position in ``match_seq``, and rejected lines have their content in ``rejected_text``.
    """
    lines_df = SeasonArchive.from_folder(spark, input_dir).keyed_lines()
    target_table = when(isnull("match_seq"), "rejected_lines").otherwise("matches")
    return publish_tables(
        lines_df, output_dir, target_table, ["matches", "rejected_lines"]
    )["matches"]


def archive_training_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    league: LeagueFormat = STANDARD_LEAGUE,
) -> DataFrame:
    """Load all season files, then build the quarantine and training tables from the stored matches.

    Publishes the same tables as ``load-archive``, ``quarantine`` and ``build-training``. Quarantined rows keep their
    position in the season. Returns the stored training rows with their source file ``path`` and ``match_seq``.
    """
    matches_df = load_archive(spark, input_dir, output_dir)
    _, training_df = run_concurrently(
        spark,
        lambda: quarantine_matches(matches_df, output_dir),
        lambda: build_training_table(matches_df, output_dir, league),
    )
    positions_df = matches_df.filter(col("match_seq") < league.matches).select(
        *MATCH_KEY, "path", "match_seq"
    )
    return training_df.join(positions_df, MATCH_KEY).select(
        "path", "match_seq", *training_df.columns
    )


def baseline_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    league: LeagueFormat = STANDARD_LEAGUE,
) -> DataFrame:
    """Report the baseline accuracy of always predicting a home win, or an away win, for each complete file.

    Publishes ``baselines`` and ``dropped_files`` (files with an unexpected row count), and returns ``baselines``.
    """
    archive = SeasonArchive.from_folder(spark, input_dir)
    rates_df = materialize(
        season_win_rates(archive.matches()).withColumnRenamed("season_id", "path")
    )
    season_rates_df = rates_df.select(
        "path", extract_season_label(col("path")).alias("season"), *rates_df.columns[1:]
    )
    row_counts_df = (
        archive.files.join(rates_df, "path", "left")
        .select("path", "match_rows")
        .fillna(0)
    )
    tables = publish(
        spark,
        output_dir,
        baselines=baseline_win_rates(season_rates_df, league),
        dropped_files=row_counts_df.filter(col("match_rows") != league.matches),
    )
    show(f"Files dropped for not having {league.matches} rows", tables["dropped_files"])
    return tables["baselines"]
