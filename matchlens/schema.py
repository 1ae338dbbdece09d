"""League format, schemas and column names for the library's input and output tables."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LeagueFormat:
    """A double round-robin league, in which every team plays every other team at home and away."""

    teams: int = 20

    def __post_init__(self) -> None:
        if self.teams < 2 or self.teams % 2:
            raise ValueError(
                f"a league needs an even number of teams, at least 2; got {self.teams}"
            )

    @property
    def matches(self) -> int:
        return self.teams * (self.teams - 1)

    @property
    def games_per_team(self) -> int:
        return 2 * (self.teams - 1)

    @property
    def matches_per_week(self) -> int:
        return self.teams // 2


STANDARD_LEAGUE = LeagueFormat()

# Each season is one results file. The line number is unique within a season and defines match order.
MATCH_KEY = ["season_id", "line_no"]

# Maps season file CSV headers to match column names.
CSV_COLUMNS = {
    "Date": "match_date",
    "HomeTeam": "home_team",
    "AwayTeam": "away_team",
    "FTHG": "home_goals",
    "FTAG": "away_goals",
    "FTR": "result",
    "HS": "home_shots",
    "AS": "away_shots",
    "HST": "home_shots_on_target",
    "AST": "away_shots_on_target",
}
MATCH_COLUMNS = list(CSV_COLUMNS.values())
GOAL_COLUMNS = ["home_goals", "away_goals"]
SHOT_COLUMNS = [
    "home_shots",
    "away_shots",
    "home_shots_on_target",
    "away_shots_on_target",
]
COUNT_COLUMNS = [*GOAL_COLUMNS, *SHOT_COLUMNS]
SCORE_COLUMNS = ["home_team", "away_team", *GOAL_COLUMNS, "result"]

MATCH_SCHEMA = ", ".join(
    f"{name} {'int' if name in COUNT_COLUMNS else 'string'}" for name in MATCH_COLUMNS
)
FEED_SCHEMA = (
    "message_id bigint, season_id bigint, line_no bigint, sent_at timestamp, withdrawn boolean, "
    f"played_at timestamp, {MATCH_SCHEMA}"
)

# Team statistics, in the order they appear in the clustering feature vector.
PROFILE_COLUMNS = [
    "games",
    "points",
    "goals_for",
    "goals_against",
    "shots_for",
    "shots_against",
    "on_target_for",
    "on_target_against",
]

# Pre-match features. "ht" and "at" are the home and away team, "gd" goal difference and "p" points;
# "hm1" and "am1" are each side's latest outcome, "hm2" and "am2" the one before, and so on.
FORM_LENGTH = 3
RATE_COLUMNS = ["htgd", "atgd", "htp", "atp"]
FORM_COLUMNS = [f"{side}m{lag}" for lag in range(1, FORM_LENGTH + 1) for side in "ha"]
INDICATORS = {
    f"{column}_{outcome.lower()}": (column, outcome)
    for column in FORM_COLUMNS
    for outcome in "DLW"
}
FEATURE_COLUMNS = [*RATE_COLUMNS, *INDICATORS]
