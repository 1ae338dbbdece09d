"""Queries that validate, filter and aggregate the typed match table by season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from matchlens.jobs.tables import quarantine_matches
from matchlens.operators import season_stats, seasons, validation
from matchlens.schema import MATCH_KEY
from matchlens.sources.scratch import new_scratch_path
from matchlens.sources.tables import load_table


def season_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each season is valid for pre-match features, with the reason if it is not."""
    return validation.validate_seasons(load_table(spark, data_dir, "matches"))


def match_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split matches into clean and quarantine tables and return one row per validation error."""
    matches = load_table(spark, data_dir, "matches", all_columns=True)
    invalid_matches = quarantine_matches(matches, new_scratch_path(spark, "validation"))
    return invalid_matches.select(*MATCH_KEY, explode("problems").alias("problem"))


def repeated_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate matches within a season, which inflate team totals and season row counts."""
    return validation.find_duplicate_matches(load_table(spark, data_dir, "matches"))


def complete_season_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams, goals and result for each match in seasons with exactly 380 rows."""
    return seasons.scores(
        seasons.filter_complete_seasons(load_table(spark, data_dir, "matches"))
    )


def match_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's position in its season file and its match week."""
    return seasons.with_match_weeks(
        load_table(spark, data_dir, "matches").select(MATCH_KEY)
    )


def season_first_last_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five rows of each season, to help detect truncated or padded files."""
    return seasons.get_first_and_last_matches(load_table(spark, data_dir, "matches"))


def season_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct home teams for each season, in order of first appearance."""
    return seasons.get_home_teams(load_table(spark, data_dir, "matches"))


def filter_matches(
    spark: SparkSession,
    data_dir: str,
    start_year: int | None = 2022,
    result: str | None = "H",
    home_team: str | None = None,
) -> DataFrame:
    """Filter matches by season start year, result and home team. Defaults to home wins in the 2022 season."""
    matches = load_table(spark, data_dir, "matches")
    seasons_df = load_table(spark, data_dir, "seasons")
    return seasons.select_matches(matches, seasons_df, start_year, result, home_team)


def team_home_goals(
    spark: SparkSession, data_dir: str, team: str = "Quillmere Athletic"
) -> DataFrame:
    """Return the given team's home game count and total home goals for each complete season."""
    return season_stats.team_home_goals(load_table(spark, data_dir, "matches"), team)


def home_goals_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum home goals by team for each complete season."""
    return season_stats.home_goals_by_team(load_table(spark, data_dir, "matches"))


def season_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home and away win rates for each complete season in the match table, plus the mean home win rate."""
    return season_stats.baseline_win_rates(
        season_stats.season_win_rates(load_table(spark, data_dir, "matches"))
    )


def league_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the season win rates by league to compare home advantage."""
    matches = load_table(spark, data_dir, "matches")
    seasons_df = load_table(spark, data_dir, "seasons")
    return season_stats.league_win_rates(matches, seasons_df)


def approx_team_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of teams and pairings per year."""
    matches = load_table(spark, data_dir, "matches")
    seasons_df = load_table(spark, data_dir, "seasons")
    return season_stats.yearly_coverage(matches, seasons_df)
