"""Column expressions for match results and the outcomes and points of the home and away sides."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnull,
    lit,
    raise_error,
    when,
)

# Result codes: home win, draw, away win.
RESULT_CODES = ["H", "D", "A"]
OPPOSITE_SIDE = {"home": "away", "away": "home"}
WINNING_RESULT = {"home": "H", "away": "A"}
WIN_POINTS = 3
DRAW_POINTS = 1
# Placeholder for an unplayed game in a form string.
NO_GAME_CODE = "M"


def result_is(code: str) -> Column:
    """Check whether ``result`` equals ``code``. Null-safe: a null result gives false."""
    return col("result").eqNullSafe(code)


def has_known_result() -> Column:
    """Check whether ``result`` is one of ``RESULT_CODES``. Never evaluates to null."""
    return col("result").isNotNull() & col("result").isin(RESULT_CODES)


def any_missing(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, (isnull(name) for name in columns))


def result_from_goals() -> Column:
    """Derive the result code from the full-time goals. Returns null if either goal count is null."""
    goal_diff = goal_difference("home")
    return when(goal_diff > 0, "H").when(goal_diff < 0, "A").when(goal_diff == 0, "D")


def goal_difference(side: str) -> Column:
    """Return the goals scored by ``side`` minus the goals it conceded."""
    return col(f"{side}_goals").cast("bigint") - col(f"{OPPOSITE_SIDE[side]}_goals")


def team_outcome(side: str) -> Column:
    """Return ``W``, ``D`` or ``L`` for ``side``. Null and unknown results count as draws."""
    return (
        when(result_is(WINNING_RESULT[side]), "W")
        .when(result_is(WINNING_RESULT[OPPOSITE_SIDE[side]]), "L")
        .otherwise("D")
    )


def outcome_points(outcome: Column) -> Column:
    """Map a ``W``, ``D`` or ``L`` outcome to league points."""
    return (
        when(outcome == "W", WIN_POINTS).when(outcome == "D", DRAW_POINTS).otherwise(0)
    )


def match_points(side: str) -> Column:
    """Return the league points for ``side``. Raises on an unknown result, so filter out such matches first."""
    error_message = concat(
        lit("unknown match result: "), coalesce("result", lit("null"))
    )
    return when(has_known_result(), outcome_points(team_outcome(side))).otherwise(
        raise_error(error_message)
    )


def home_win_label() -> Column:
    """Return ``H`` for a home win and ``NH`` otherwise."""
    return when(result_is("H"), "H").otherwise("NH")


def result_rate(code: str) -> Column:
    """Return an aggregate expression for the fraction of all rows whose result equals ``code``."""
    return count_if(result_is(code)) / count("*")
