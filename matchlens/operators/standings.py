"""League standings: latest per season, game by game, and as a team-by-game matrix."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    rank,
)

from matchlens.functions.hashing import hash_salt
from matchlens.functions.results import outcome_points
from matchlens.operators.history import TEAM_SEASON_KEY, to_non_null_team_games
from matchlens.operators.validation import get_valid_team_games, get_valid_team_logs
from matchlens.schema import STANDARD_LEAGUE, LeagueFormat
from matchlens.sources.scratch import materialize

# Number of salt buckets used to avoid join skew when many teams have the same points and goal difference.
RECORD_SALT_BUCKETS = 64


def compute_season_standings(matches: DataFrame) -> DataFrame:
    """Rank each season's teams by points, then goal difference; tied teams share a place.

    A season may have any number of teams but few distinct (points, goal difference) pairs, so ranks are
    computed over those pairs and joined back to the teams.
    """
    outcome = col("outcome")
    team_totals = (
        to_non_null_team_games(matches)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            count("*").alias("games"),
            count_if(outcome == "W").alias("wins"),
            count_if(outcome == "D").alias("draws"),
            count_if(outcome == "L").alias("losses"),
            F.sum(outcome_points(outcome)).alias("points"),
            coalesce(F.sum("goal_diff"), lit(0)).alias("goal_diff"),
        )
    )
    salted = materialize(
        team_totals.withColumn("salt", hash_salt("team", salts=RECORD_SALT_BUCKETS))
    )
    rank_key = ["season_id", "points", "goal_diff"]
    cumulative_count = F.sum("count").over(
        Window.partitionBy("season_id").orderBy(desc("points"), desc("goal_diff"))
    )
    tied_count = F.sum("count").over(Window.partitionBy(*rank_key))
    ranks = (
        salted.groupBy(*rank_key, "salt")
        .count()
        .withColumn("place", cumulative_count - tied_count + 1)
    )
    return salted.join(ranks, [*rank_key, "salt"]).select(*team_totals.columns, "place")


def standings_by_game(
    matches: DataFrame, league: LeagueFormat = STANDARD_LEAGUE
) -> DataFrame:
    """Rank each team of a valid season after each game, against the other teams at the same game number."""
    rank_window = Window.partitionBy("season_id", "game_no").orderBy(
        desc("total_points"), desc("total_goal_diff")
    )
    team_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("game_no")
    return (
        get_valid_team_games(matches, league)
        .select(*TEAM_SEASON_KEY, "game_no", "total_points", "total_goal_diff")
        .withColumn("place", rank().over(rank_window))
        .withColumn("places_gained", lag("place").over(team_window) - col("place"))
    )


def build_game_matrix(
    matches: DataFrame, league: LeagueFormat = STANDARD_LEAGUE
) -> DataFrame:
    """Return one row per team of a valid season, with its outcomes and arrays of running totals starting at 0."""

    def prepend_zero(field: str) -> Column:
        return array_prepend(col(f"log.{field}"), lit(0).cast("bigint"))

    return get_valid_team_logs(matches, league).select(
        *TEAM_SEASON_KEY,
        array_join("log.outcome", "").alias("outcomes"),
        prepend_zero("total_points").alias("running_points"),
        prepend_zero("total_goal_diff").alias("running_goal_diff"),
    )
