"""Filtering and ordering the matches of each season."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc, floor, lit

from matchlens.operators.joins import lookup_join, union_by_name
from matchlens.operators.ordering import (
    is_beyond_first_block,
    line_block_id,
    add_season_row_number,
)
from matchlens.operators.tasks import repartition_by_key
from matchlens.schema import MATCH_KEY, SCORE_COLUMNS, STANDARD_LEAGUE, LeagueFormat

# Maximum number of oversized season ids to broadcast for filtering their rows out before a shuffle.
BROADCAST_SEASONS = 50_000
# Approximate maximum number of matches per task for window functions partitioned by season.
TASK_MATCHES = 200_000


def scores(matches: DataFrame) -> DataFrame:
    """Select the columns needed for prediction: match key, teams, goals and result."""
    return matches.select(*MATCH_KEY, *SCORE_COLUMNS)


def join_by_season(
    matches: DataFrame, seasons: DataFrame, how: str = "left"
) -> DataFrame:
    """Join rows that have a match key to a table with one row per season, handling skew from large seasons."""
    return lookup_join(matches, seasons, ["season_id"], line_block_id(), how)


def filter_complete_seasons(
    matches: DataFrame, league: LeagueFormat = STANDARD_LEAGUE
) -> DataFrame:
    """Keep the seasons that have exactly ``league.matches`` rows, and add ``match_seq``.

    An oversized season would skew the shuffle by season, so the largest are removed first; finding them only
    requires counting rows beyond the first block of lines. Any beyond the ``BROADCAST_SEASONS`` limit are each
    a tiny fraction of the table and are removed by the exact count after the shuffle.
    Downstream windows and aggregations within a season need no further shuffle.
    """
    oversized_seasons = (
        matches.filter(is_beyond_first_block())
        .groupBy("season_id")
        .count()
        .filter(col("count") > league.matches)
        .orderBy(desc("count"))
        .limit(BROADCAST_SEASONS)
    )
    full_season_window = _season_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_match_seq(
            matches.join(
                broadcast(oversized_seasons.select("season_id")),
                "season_id",
                "left_anti",
            ),
            matches.count(),
        )
        .withColumn("size", F.count("*").over(full_season_window))
        .filter(col("size") == league.matches)
        .drop("size")
    )


def _season_window() -> WindowSpec:
    return Window.partitionBy("season_id").orderBy("line_no")


def _repartition_by_season(matches: DataFrame, max_rows: int) -> DataFrame:
    """Repartition by season, targeting ``TASK_MATCHES`` rows per partition and a multiple of the cluster's core count.

    Spark would size the partitions by compressed shuffle bytes, but a match takes many times that much memory in
    the downstream sorts, which all buffer their rows at the same time.
    """
    return repartition_by_key(matches, ["season_id"], max_rows, TASK_MATCHES)


def with_match_seq(matches: DataFrame, max_rows: int) -> DataFrame:
    """Add ``match_seq``, the zero-based position in the season. Assumes normal-sized seasons and at most ``max_rows`` rows."""
    return _repartition_by_season(matches, max_rows).withColumn(
        "match_seq", F.row_number().over(_season_window()) - 1
    )


def match_week(match_seq: Column, league: LeagueFormat = STANDARD_LEAGUE) -> Column:
    """Derive the one-based match week from a match's position in its file, ignoring dates."""
    return floor(match_seq / league.matches_per_week) + 1


def with_match_weeks(
    matches: DataFrame, league: LeagueFormat = STANDARD_LEAGUE
) -> DataFrame:
    """Add ``match_seq``, the gapless zero-based position in the season, and ``mw``, the match week."""
    return add_season_row_number(matches, "match_seq").withColumn(
        "mw", match_week(col("match_seq"), league)
    )


def get_first_and_last_matches(matches: DataFrame, count: int = 5) -> DataFrame:
    """Return the first and last ``count`` rows of each season, labelled by ``edge``, to spot truncated or padded files.

    Spark also applies the rank limit before the shuffle, so a task writes at most ``count`` rows per season.
    """

    def get_edge_rows(edge: str, order_by: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("season_id").orderBy(order_by)
        )
        top_rows = matches.withColumn("place", row_number).filter(col("place") <= count)
        return top_rows.select(
            "season_id", lit(edge).alias("edge"), "line_no", *SCORE_COLUMNS
        )

    return union_by_name(
        [get_edge_rows("first", asc("line_no")), get_edge_rows("last", desc("line_no"))]
    )


def get_home_teams(matches: DataFrame) -> DataFrame:
    """Return the distinct home teams of each season, numbered from 1 in order of first appearance."""
    first_appearances = matches.groupBy("season_id", "home_team").agg(
        F.min("line_no").alias("line_no")
    )
    numbered = add_season_row_number(first_appearances, "position")
    return numbered.select(
        "season_id", (col("position") + 1).alias("team_no"), "home_team"
    )


def select_matches(
    matches: DataFrame,
    seasons: DataFrame,
    start_year: int | None = None,
    result: str | None = None,
    home_team: str | None = None,
) -> DataFrame:
    """Return the matches that satisfy all the given filters, with their league."""
    selected = scores(matches)
    if result is not None:
        selected = selected.filter(col("result") == result)
    if home_team is not None:
        selected = selected.filter(col("home_team") == home_team)
    if start_year is not None:
        seasons = seasons.filter(col("start_year") == start_year)
    how = "left" if start_year is None else "inner"
    with_league = join_by_season(selected, seasons.select("season_id", "league"), how)
    return with_league.select(*MATCH_KEY, "league", *SCORE_COLUMNS)
