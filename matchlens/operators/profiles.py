"""Team profiles: matches exploded into one row per side and aggregated into the eight totals used for clustering."""

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    inline_outer,
    lit,
    struct,
    when,
)

from matchlens.functions.results import (
    DRAW_POINTS,
    OPPOSITE_SIDE,
    RESULT_CODES,
    WIN_POINTS,
    WINNING_RESULT,
    any_missing,
    has_known_result,
    match_points,
)
from matchlens.schema import COUNT_COLUMNS, MATCH_KEY, PROFILE_COLUMNS
from matchlens.sources.scratch import materialize

# Maps the prefix of each for/against pair of totals to the match statistic that it sums.
STATISTICS = {"goals": "goals", "shots": "shots", "on_target": "shots_on_target"}
SUMMED_COLUMNS = [name for name in PROFILE_COLUMNS if name != "games"]


def _get_statistic_columns(side: str) -> dict[str, str]:
    """Map each ``_for`` and ``_against`` column to its source match column for ``side``."""
    return {
        f"{prefix}_{direction}": f"{source_side}_{statistic}"
        for prefix, statistic in STATISTICS.items()
        for direction, source_side in (("for", side), ("against", OPPOSITE_SIDE[side]))
    }


def _has_valid_stats() -> Column:
    return ~any_missing(COUNT_COLUMNS) & has_known_result()


def get_invalid_matches(matches: DataFrame) -> DataFrame:
    """Return the matches that ``explode_team_fixtures`` filters out, with a ``reason`` column."""
    reason = when(any_missing(COUNT_COLUMNS), "missing_number").otherwise(
        "unknown_result"
    )
    return matches.filter(~_has_valid_stats()).withColumn("reason", reason)


def build_fixture_pair() -> Column:
    """Build an array of two structs per match, one from each team's perspective, home first."""
    side_structs = [
        struct(
            lit(side).alias("side"),
            col(f"{side}_team").alias("team"),
            "match_date",
            match_points(side).alias("points"),
            *(
                col(source).alias(name)
                for name, source in _get_statistic_columns(side).items()
            ),
        )
        for side in OPPOSITE_SIDE
    ]
    return array(*side_structs)


def explode_team_fixtures(
    matches: DataFrame, keep: Sequence[str] = MATCH_KEY
) -> DataFrame:
    """Explode each match that has all six counts and a known result into one row per side."""
    return matches.filter(_has_valid_stats()).select(
        *keep, inline(build_fixture_pair())
    )


def _total_aggregates() -> list[Column]:
    return [
        count("match_date").alias("games"),
        *(F.sum(name).alias(name) for name in SUMMED_COLUMNS),
    ]


def compute_team_totals(matches: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate each team's totals, overall or grouped by the ``within`` columns.

    A match with a null date contributes to the sums but is not counted in ``games``.
    """
    return (
        explode_team_fixtures(matches, keep=within)
        .groupBy(*within, "team")
        .agg(*_total_aggregates())
    )


def compute_totals_and_invalid_matches(
    matches: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Materialize the team totals and the invalid matches in a single pass, for input that is expensive to read.

    Each invalid match passes through the aggregation as its own group, so the valid matches need not be persisted.
    """
    invalid_row = when(~_has_valid_stats(), struct("*")).alias("aside")
    fixtures = matches.select(
        invalid_row, inline_outer(when(_has_valid_stats(), build_fixture_pair()))
    )
    aggregated = materialize(
        fixtures.groupBy("aside", "team").agg(*_total_aggregates())
    )
    invalid_matches = get_invalid_matches(
        aggregated.filter("aside IS NOT NULL").select("aside.*")
    )
    return aggregated.filter("aside IS NULL").drop("aside"), invalid_matches


def build_team_totals_stage() -> SQLTransformer:
    """Build ``compute_team_totals`` as a SQL pipeline stage, so a saved model can score match rows on plain Spark."""

    def build_struct_sql(side: str) -> str:
        win_code = WINNING_RESULT[side]
        points_sql = f"CASE result WHEN '{win_code}' THEN {WIN_POINTS} WHEN 'D' THEN {DRAW_POINTS} ELSE 0 END"
        statistics_sql = ", ".join(
            f"{source} AS {name}"
            for name, source in _get_statistic_columns(side).items()
        )
        return f"struct({side}_team AS team, {points_sql} AS points, {statistics_sql})"

    sums_sql = ", ".join(f"sum(fixture.{name}) AS {name}" for name in SUMMED_COLUMNS)
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in COUNT_COLUMNS)
    return SQLTransformer(statement=f"""
            SELECT fixture.team, count(match_date) AS games, {sums_sql}
            FROM __THIS__ LATERAL VIEW inline(array({build_struct_sql("home")}, {build_struct_sql("away")})) fixture
            WHERE {not_null_sql} AND result IN {tuple(RESULT_CODES)}
            GROUP BY fixture.team
        """)
