"""Pre-match features for both teams, and the training table built from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lead,
    lit,
    rpad,
    struct,
    substring,
    when,
)

from matchlens.functions.hashing import hash_salt
from matchlens.functions.results import NO_GAME_CODE, OPPOSITE_SIDE, home_win_label
from matchlens.operators.history import (
    TEAM_SEASON_KEY,
    aggregate_block_states,
    playing_order_window,
    get_latest_states,
    to_non_null_team_games,
    compute_pre_game_states,
    total_goal_diff,
)
from matchlens.operators.joins import lookup_join
from matchlens.operators.ordering import line_block_id, add_row_number_by_block
from matchlens.operators.seasons import join_by_season, match_week
from matchlens.operators.validation import get_valid_team_games
from matchlens.schema import (
    FORM_COLUMNS,
    FORM_LENGTH,
    MATCH_KEY,
    RATE_COLUMNS,
    STANDARD_LEAGUE,
    LeagueFormat,
)
from matchlens.sources.scratch import materialize

PREMATCH_COLUMNS = [
    *MATCH_KEY,
    "home_team",
    "away_team",
    "result",
    "mw",
    *RATE_COLUMNS,
    *FORM_COLUMNS,
]
TRAINING_VALUE_COLUMNS = ["ftr", *RATE_COLUMNS, *FORM_COLUMNS]
# Up to and including this week, teams have played too few games to fill the form window.
WARM_UP_WEEKS = FORM_LENGTH


def _side_features(
    side: str, goal_diff: Column, points: Column, form: Column
) -> dict[str, Column]:
    """Return the five features of the home or away side, keyed by column name."""
    prefix = side[0]
    padded_form = rpad(form, FORM_LENGTH, NO_GAME_CODE)
    form_cols = {
        f"{prefix}m{lag}": substring(padded_form, lag, 1)
        for lag in range(1, FORM_LENGTH + 1)
    }
    return {f"{prefix}tgd": goal_diff, f"{prefix}tp": points, **form_cols}


def _team_stats_struct(goal_diff: Column, points: Column, form: Column) -> Column:
    return struct(
        goal_diff.alias("goal_diff"), points.alias("points"), form.alias("form")
    )


def _pivot_sides(games: DataFrame, *partition_cols: str) -> DataFrame:
    """Pivot each match's home and away rows into one row, expanding each side's ``record`` into feature columns."""
    window = playing_order_window(*partition_cols)
    pivoted = games.withColumns(
        {f"away_{name}": lead(name).over(window) for name in ("team", "record")}
    )
    pivoted = pivoted.filter("side = 'home'").withColumnsRenamed(
        {"team": "home_team", "record": "home_record"}
    )
    features = {}
    for side in OPPOSITE_SIDE:
        team_stats = col(f"{side}_record")
        features |= _side_features(
            side, team_stats["goal_diff"], team_stats["points"], team_stats["form"]
        )
    return pivoted.withColumns(features)


def _build_features_after_game(games: DataFrame, game_no: Column) -> DataFrame:
    """Build features for ``get_valid_team_games`` rows from each side's state after ``game_no`` (0 is season start)."""
    recent_games = [
        get("log", (game_no - 1 - lag).cast("int")) for lag in range(FORM_LENGTH)
    ]
    totals = (
        coalesce(recent_games[0][name], lit(0))
        for name in ("total_goal_diff", "total_points")
    )
    team_stats = _team_stats_struct(
        *totals, concat_ws("", *(game["outcome"] for game in recent_games))
    )
    return _pivot_sides(games.withColumn("record", team_stats), "season_id").select(
        PREMATCH_COLUMNS
    )


def features_by_week(
    matches: DataFrame,
    league: LeagueFormat = STANDARD_LEAGUE,
    status: DataFrame | None = None,
) -> DataFrame:
    """Build features for each match of a valid season from both teams' state after their game number ``mw - 1``.

    This is a team's previous game only if it plays once a week. After a postponement the state may miss a
    game or leak the match's own result; ``find_week_lookup_errors`` lists those cases and ``leak_free_features``
    avoids them. Pass a stored ``validate_seasons`` result as ``status`` to skip revalidating the seasons.
    """
    return _build_features_after_game(
        get_valid_team_games(matches, league, status), col("mw") - 1
    )


def leak_free_features(
    matches: DataFrame, league: LeagueFormat = STANDARD_LEAGUE
) -> DataFrame:
    """Build features for each match of a valid season from both teams' state after their previous game."""
    return _build_features_after_game(
        get_valid_team_games(matches, league), col("game_no") - 1
    )


def features_by_previous_game(
    matches: DataFrame, league: LeagueFormat = STANDARD_LEAGUE
) -> DataFrame:
    """Build ``leak_free_features`` for every match, in seasons of any size or format; null teams get null features."""
    team_stats = _team_stats_struct(total_goal_diff(), col("total_points"), col("form"))
    games = compute_pre_game_states(matches).withColumn(
        "record", when(col("team").isNotNull(), team_stats)
    )
    pivoted = _pivot_sides(games, "season_id", "block")
    matches_with_block = matches.withColumn("block", line_block_id())
    numbered = add_row_number_by_block(
        pivoted, ["season_id"], ["line_no"], "match_seq", counted=matches_with_block
    )
    return numbered.withColumn("mw", match_week(col("match_seq"), league)).select(
        PREMATCH_COLUMNS
    )


def find_week_lookup_errors(
    matches: DataFrame, league: LeagueFormat = STANDARD_LEAGUE
) -> DataFrame:
    """Return the sides whose ``features_by_week`` include the match itself (``leak``) or miss a game (``stale``)."""
    problem = (
        when(col("game_no") < col("mw"), "leak").otherwise("stale").alias("problem")
    )
    misaligned_games = get_valid_team_games(matches, league).filter("game_no != mw")
    return misaligned_games.select(*MATCH_KEY, "side", "team", "mw", "game_no", problem)


def build_training_rows(features: DataFrame) -> DataFrame:
    """Build labelled rows for home-win prediction, dividing totals by the match week and dropping warm-up weeks."""
    return features.filter(col("mw") > WARM_UP_WEEKS).select(
        *MATCH_KEY,
        home_win_label().alias("ftr"),
        *((col(name) / col("mw")).alias(name) for name in RATE_COLUMNS),
        *FORM_COLUMNS,
    )


def training_table(
    matches: DataFrame, league: LeagueFormat = STANDARD_LEAGUE
) -> DataFrame:
    """Build the training rows for all valid seasons, with features looked up by match week."""
    return build_training_rows(features_by_week(matches, league))


def build_upcoming_features(fixtures: DataFrame, matches: DataFrame) -> DataFrame:
    """Build model features for unplayed fixtures from each team's latest state in the fixture's season.

    A team's games played plus one is used as the match week. Unknown teams get zero games and no form.
    """
    season_matches = join_by_season(
        matches, fixtures.select("season_id").distinct(), "left_semi"
    )
    state = struct("games", "total_points", "total_goal_diff", "form").alias("state")
    states = materialize(
        get_latest_states(
            aggregate_block_states(to_non_null_team_games(season_matches))
        ).select(*TEAM_SEASON_KEY, state)
    )
    for side in OPPOSITE_SIDE:
        team_col = f"{side}_team"
        games_played = coalesce("state.games", lit(0))
        features = _side_features(
            side,
            goal_diff=when(games_played == 0, 0).otherwise(col("state.total_goal_diff"))
            / (games_played + 1),
            points=coalesce("state.total_points", lit(0)) / (games_played + 1),
            form=coalesce("state.form", lit("")),
        )
        joined = lookup_join(
            fixtures,
            states.withColumnRenamed("team", team_col),
            ["season_id", team_col],
            hash_salt("fixture_id"),
        )
        fixtures = joined.withColumns({f"{side}_games": games_played, **features}).drop(
            "state"
        )
    return fixtures.select(
        "fixture_id", "home_games", "away_games", *RATE_COLUMNS, *FORM_COLUMNS
    )
