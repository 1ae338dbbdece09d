"""Per-team game history within a season, in file order, with the cumulative state after each game.

A *state* is five columns: ``games``, ``total_points``, ``known_goal_diff`` (summed over the games that
have both goal counts), ``unscored_games`` (the number that do not) and ``form`` (outcomes, newest first).
The states of consecutive ranges of games can be merged, so a very long season can be processed in
independent blocks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    inline,
    isnull,
    lag,
    lead,
    lit,
    rpad,
    struct,
    substr,
    substring,
    when,
)

from matchlens.functions.results import (
    NO_GAME_CODE,
    OPPOSITE_SIDE,
    goal_difference,
    outcome_points,
    team_outcome,
)
from matchlens.operators.joins import union_by_name
from matchlens.operators.ordering import is_beyond_first_block, line_block_id
from matchlens.operators.seasons import join_by_season
from matchlens.schema import FORM_LENGTH, MATCH_KEY

TEAM_SEASON_KEY = ["season_id", "team"]
TEAM_BLOCK_KEY = [*TEAM_SEASON_KEY, "block"]
STATE_COUNTERS = ["games", "total_points", "known_goal_diff", "unscored_games"]


def to_team_games(matches: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each match into two rows with ``side``, ``team``, ``outcome``, ``goal_diff`` and ``keep_cols``."""
    side_structs = [
        struct(
            lit(side).alias("side"),
            col(f"{side}_team").alias("team"),
            team_outcome(side).alias("outcome"),
            goal_difference(side).alias("goal_diff"),
        )
        for side in OPPOSITE_SIDE
    ]
    return matches.select(*MATCH_KEY, *keep_cols, inline(array(*side_structs)))


def to_non_null_team_games(matches: DataFrame) -> DataFrame:
    """Return the ``to_team_games`` rows whose team is not null."""
    return to_team_games(matches).filter(col("team").isNotNull())


def playing_order_window(*partition_cols: str) -> WindowSpec:
    """Return a window ordered by line number, with the home side first if a team is listed against itself."""
    return Window.partitionBy(*partition_cols).orderBy("line_no", desc("side"))


def _single_game_state() -> dict[str, Column]:
    return {
        "games": lit(1),
        "total_points": outcome_points(col("outcome")),
        "known_goal_diff": coalesce("goal_diff", lit(0)),
        "unscored_games": isnull("goal_diff").cast("int"),
        "form": col("outcome"),
    }


def _cumulative_state(
    window: WindowSpec, form_length: int, skip: int = 0
) -> dict[str, Column]:
    """Accumulate the states in ``window`` up to the current row, excluding the latest ``skip`` rows."""
    running_window = window.rowsBetween(Window.unboundedPreceding, -skip)
    lagged_forms = [
        lag("form", offset).over(window) for offset in range(skip, skip + form_length)
    ]
    state = {name: F.sum(name).over(running_window) for name in STATE_COUNTERS}
    return state | {"form": substring(concat_ws("", *lagged_forms), 1, form_length)}


def aggregate_block_states(
    games: DataFrame, form_length: int = FORM_LENGTH
) -> DataFrame:
    """Aggregate games into one state per season, team and ``block``."""
    window = playing_order_window(*TEAM_BLOCK_KEY)
    game_states = games.withColumns({"block": line_block_id(), **_single_game_state()})
    is_last = lead("line_no").over(window).isNull()
    states = game_states.withColumns(
        {"is_last": is_last, **_cumulative_state(window, form_length)}
    )
    return states.filter("is_last").select(*TEAM_BLOCK_KEY, *STATE_COUNTERS, "form")


def _compute_opening_states(matches: DataFrame, form_length: int) -> DataFrame:
    """Compute the ``opening`` state, accumulated from earlier games, for each of a team's blocks after its first."""
    long_seasons = (
        matches.filter(is_beyond_first_block()).select("season_id").distinct()
    )
    games = to_non_null_team_games(join_by_season(matches, long_seasons, "left_semi"))
    prior_state = _cumulative_state(
        Window.partitionBy(*TEAM_SEASON_KEY).orderBy("block"), form_length, skip=1
    )
    opening = struct(*(value.alias(name) for name, value in prior_state.items())).alias(
        "opening"
    )
    return (
        aggregate_block_states(games, form_length)
        .select(*TEAM_BLOCK_KEY, opening)
        .filter("opening.games > 0")
    )


def compute_post_game_states(
    matches: DataFrame, form_length: int = FORM_LENGTH
) -> DataFrame:
    """Return ``to_team_games`` rows with ``result``, ``block`` and the state after each game.

    The state is not meaningful for a null team. Matches are shuffled once, by season and block. A team's
    opening state is added to its block as an extra row with a null line number, so it sorts first and seeds
    the running totals. Normal-sized seasons fit in one block and need no opening state.
    """
    opening_states = _compute_opening_states(matches, form_length).withColumnRenamed(
        "team", "home_team"
    )
    combined = union_by_name(
        [matches.withColumn("block", line_block_id()), opening_states]
    ).repartition("season_id", "block")
    # Put team first: Spark sorts fastest on a high-cardinality leading key, and a partition holds few seasons.
    window = playing_order_window("team", "season_id", "block")
    return (
        to_team_games(combined, "result", "block", "opening")
        .withColumns(
            {
                name: coalesce(f"opening.{name}", value)
                for name, value in _single_game_state().items()
            }
        )
        .withColumns(_cumulative_state(window, form_length))
        .filter("line_no IS NOT NULL")
        .drop("opening")
    )


def compute_pre_game_states(matches: DataFrame) -> DataFrame:
    """Compute the state before each game by subtracting that game from its post-game state."""
    game_state = _single_game_state()
    pre_game_counters = {name: col(name) - game_state[name] for name in STATE_COUNTERS}
    return compute_post_game_states(matches, FORM_LENGTH + 1).withColumns(
        pre_game_counters | {"form": substr("form", lit(2))}
    )


def total_goal_diff() -> Column:
    """Return a state's goal difference, or null if any of its games is missing a goal count."""
    return when(col("unscored_games") == 0, col("known_goal_diff"))


def get_latest_states(block_states: DataFrame) -> DataFrame:
    """Merge ``aggregate_block_states`` rows into each team's final games, points, goal difference and form per season."""
    block_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy("block")
    is_latest = lead("block").over(block_window).isNull()
    return (
        block_states.withColumns(
            _cumulative_state(block_window, FORM_LENGTH) | {"is_latest": is_latest}
        )
        .filter("is_latest")
        .select(
            *TEAM_SEASON_KEY,
            "games",
            "total_points",
            total_goal_diff().alias("total_goal_diff"),
            rpad("form", FORM_LENGTH, NO_GAME_CODE).alias("form"),
        )
    )


def game_log(matches: DataFrame) -> DataFrame:
    """Return each non-null team's games per season, numbered from 1, with running points and goal difference."""
    states = compute_post_game_states(matches).filter("team IS NOT NULL")
    return states.select(
        *MATCH_KEY,
        "side",
        "team",
        col("games").alias("game_no"),
        "outcome",
        "goal_diff",
        "total_points",
        total_goal_diff().alias("total_goal_diff"),
    )


def build_form_strings(matches: DataFrame, length: int = FORM_LENGTH) -> DataFrame:
    """Return the last ``length`` outcomes after each game, newest first.

    Until a team has played ``length`` games, its form is only the current game's outcome.
    """
    if length < 1:
        raise ValueError(f"the form length must be at least 1; got {length}")
    form = when(col("games") >= length, col("form")).otherwise(col("outcome"))
    states = compute_post_game_states(matches, length).filter("team IS NOT NULL")
    return states.select(
        *TEAM_SEASON_KEY, col("games").alias("game_no"), form.alias("form")
    )
