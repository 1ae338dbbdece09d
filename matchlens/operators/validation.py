"""Data quality checks that validate matches and seasons for the team and feature jobs and report failure reasons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    sort_array,
    struct,
    when,
)

from matchlens.functions.results import (
    any_missing,
    has_known_result,
    outcome_points,
    result_from_goals,
)
from matchlens.operators.history import (
    TEAM_SEASON_KEY,
    playing_order_window,
    to_team_games,
)
from matchlens.operators.seasons import (
    filter_complete_seasons,
    join_by_season,
    match_week,
    with_match_seq,
)
from matchlens.schema import (
    COUNT_COLUMNS,
    GOAL_COLUMNS,
    SHOT_COLUMNS,
    STANDARD_LEAGUE,
    LeagueFormat,
)


def with_validation_errors(matches: DataFrame) -> DataFrame:
    """Add ``problems``, an array of the validation errors that would make a job drop, miscount or fail on the row."""
    checks = {
        "missing_date": isnull("match_date"),
        "missing_team": any_missing(["home_team", "away_team"]),
        "missing_goals": any_missing(GOAL_COLUMNS),
        "missing_shots": any_missing(SHOT_COLUMNS),
        "unknown_result": ~has_known_result(),
        "result_conflict": has_known_result() & (result_from_goals() != col("result")),
    }
    errors = array(
        *(
            when(failed, error_code).otherwise("")
            for error_code, failed in checks.items()
        )
    )
    return matches.withColumn("problems", array_remove(errors, ""))


def find_duplicate_matches(matches: DataFrame) -> DataFrame:
    """Find the matches that appear more than once in a season, and flag whether the duplicates conflict."""
    compared_values = struct("result", *COUNT_COLUMNS)
    return (
        matches.filter(~any_missing(["home_team", "away_team"]))
        .groupBy("season_id", "match_date", "home_team", "away_team")
        .agg(
            count("*").alias("copies"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            (F.min(compared_values) != F.max(compared_values)).alias("conflicting"),
        )
        .filter("copies > 1")
    )


def _team_validation_aggregates(league: LeagueFormat) -> list[Column]:
    """Return the checks, as aggregates over a team's games, that every team in a valid season must pass."""
    has_home_game = bool_or(col("side") == "home")
    has_full_schedule = (
        col("team").isNotNull() & (count("*") == league.games_per_team) & has_home_game
    )
    return [
        has_full_schedule.alias("full_programme"),
        (count("goal_diff") == count("*")).alias("fully_scored"),
    ]


def validate_seasons(
    matches: DataFrame, league: LeagueFormat = STANDARD_LEAGUE
) -> DataFrame:
    """Return each season's ``status``: ``usable``, or its first failed check (``row_count``, ``teams`` or ``goals``)."""
    home_games = count_if(col("side") == "home").alias("home_games")
    team_checks = (
        to_team_games(matches)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(home_games, *_team_validation_aggregates(league))
    )
    status = (
        when(F.sum("home_games") != league.matches, "row_count")
        .when(~bool_and("full_programme"), "teams")
        .when(~bool_and("fully_scored"), "goals")
        .otherwise("usable")
    )
    return team_checks.groupBy("season_id").agg(
        F.sum("home_games").alias("match_rows"),
        count("team").alias("teams"),
        status.alias("status"),
    )


def get_invalid_seasons(
    matches: DataFrame, league: LeagueFormat = STANDARD_LEAGUE
) -> DataFrame:
    """Return the seasons that ``get_valid_team_logs`` excludes, each with its failure reason."""
    return validate_seasons(matches, league).filter(col("status") != "usable")


def _build_team_logs(complete_seasons: DataFrame, league: LeagueFormat) -> DataFrame:
    """Build one row per season and team, with its game ``log`` and validation flags. Requires ``match_seq``."""
    running_window = playing_order_window(*TEAM_SEASON_KEY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        "game_no": count("*").over(running_window),
        "total_points": F.sum(outcome_points(col("outcome"))).over(running_window),
        "total_goal_diff": F.sum("goal_diff").over(running_window),
    }
    log = sort_array(
        collect_list(
            struct(*running_totals, "line_no", "side", "result", "mw", "outcome")
        )
    )
    games = to_team_games(
        complete_seasons.withColumn("mw", match_week(col("match_seq"), league)),
        "result",
        "mw",
    )
    return (
        games.withColumns(running_totals)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(log.alias("log"), *_team_validation_aggregates(league))
    )


def get_valid_team_logs(
    matches: DataFrame,
    league: LeagueFormat = STANDARD_LEAGUE,
    status: DataFrame | None = None,
) -> DataFrame:
    """Return one row per team of a valid season, with an ordered ``log`` of its games and running totals.

    Logs are built only for complete seasons, so the arrays stay small and everything runs after one shuffle by season.
    Pass a materialized ``validate_seasons`` result as ``status`` to filter out invalid seasons before that shuffle.
    """
    if status is not None:
        valid_season_ids = status.filter(col("status") == "usable").select("season_id")
        team_logs = _build_team_logs(
            with_match_seq(
                join_by_season(matches, valid_season_ids, "left_semi"), matches.count()
            ),
            league,
        )
    else:
        is_valid = bool_and(col("full_programme") & col("fully_scored")).over(
            Window.partitionBy("season_id")
        )
        team_logs = (
            _build_team_logs(filter_complete_seasons(matches, league), league)
            .withColumn("usable", is_valid)
            .filter("usable")
        )
    return team_logs.select(*TEAM_SEASON_KEY, "log")


def get_valid_team_games(
    matches: DataFrame,
    league: LeagueFormat = STANDARD_LEAGUE,
    status: DataFrame | None = None,
) -> DataFrame:
    """Explode ``get_valid_team_logs`` into one row per game, keeping the ``log`` column for lookups."""
    return get_valid_team_logs(matches, league, status).select("*", inline("log"))
