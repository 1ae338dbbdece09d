"""DuckDB SQL for team totals, tiers and tier-initialised k-means. Expects a view named after each input table."""

from matchlens.plans.archive_sql import SEASON_ARCHIVE_LOAD
from matchlens.schema import PROFILE_COLUMNS

TEAM_FIXTURES = """
    WITH counted AS (
        SELECT * FROM matches
        WHERE result IN ('H', 'D', 'A') AND home_goals IS NOT NULL AND away_goals IS NOT NULL
          AND home_shots IS NOT NULL AND away_shots IS NOT NULL
          AND home_shots_on_target IS NOT NULL AND away_shots_on_target IS NOT NULL
    )
    SELECT season_id, line_no, 'home' AS side, home_team AS team, match_date,
           CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points,
           home_goals AS goals_for, away_goals AS goals_against,
           home_shots AS shots_for, away_shots AS shots_against,
           home_shots_on_target AS on_target_for, away_shots_on_target AS on_target_against
    FROM counted
    UNION ALL
    SELECT season_id, line_no, 'away', away_team, match_date,
           CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END,
           away_goals, home_goals, away_shots, home_shots, away_shots_on_target, home_shots_on_target
    FROM counted
"""

TEAM_TOTALS = f"""
    SELECT team, count(match_date) AS games, sum(points)::BIGINT AS points,
           sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against,
           sum(shots_for)::BIGINT AS shots_for, sum(shots_against)::BIGINT AS shots_against,
           sum(on_target_for)::BIGINT AS on_target_for, sum(on_target_against)::BIGINT AS on_target_against
    FROM ({TEAM_FIXTURES}) GROUP BY team
"""


def _format_profile_columns(template: str, separator: str = ", ") -> str:
    return separator.join(template.format(x=name) for name in PROFILE_COLUMNS)


_MIN_MAX_BOUNDS = f"SELECT {_format_profile_columns('min({x}) AS low_{x}, max({x}) AS high_{x}')} FROM totals"
_MIN_MAX_TEMPLATE = "coalesce(({x} - low_{x}) / nullif(high_{x} - low_{x}, 0), 0.5)"

SCALED_TEAM_PROFILES = f"""
    WITH totals AS MATERIALIZED ({TEAM_TOTALS})
    SELECT 'minmax' AS scaling, team, {_format_profile_columns(_MIN_MAX_TEMPLATE + " AS {x}")} FROM totals, ({_MIN_MAX_BOUNDS})
    UNION ALL
    SELECT 'l1', team, {_format_profile_columns("coalesce({x} / nullif(norm, 0), 0)")}
    FROM (SELECT *, {_format_profile_columns("abs({x})", " + ")} AS norm FROM totals)
    UNION ALL
    SELECT 'unit_variance', team, {_format_profile_columns("coalesce({x} / nullif(stddev_samp({x}) OVER (), 0), 0)")}
    FROM totals
"""

_TIERED_PROFILES = f"""
    totals AS MATERIALIZED ({TEAM_TOTALS}),
    profiles AS MATERIALIZED (
        SELECT team, [{_format_profile_columns(_MIN_MAX_TEMPLATE)}] AS profile,
               (ntile(3) OVER (ORDER BY points DESC, team NULLS FIRST) - 1)::INT AS tier
        FROM totals, ({_MIN_MAX_BOUNDS})
    )
"""

# Uses the pairwise silhouette definition to cross-check the moment-based formula. O(n^2), so only for small tables.
POINT_TIER_SILHOUETTE = f"""
    WITH {_TIERED_PROFILES},
    mean_distances AS (
        SELECT own.team, own.tier, other.tier AS other_tier,
               avg(list_distance(own.profile, other.profile) ** 2)
                   FILTER (own.team IS DISTINCT FROM other.team) AS distance
        FROM profiles own, profiles other GROUP BY own.team, own.tier, other.tier
    )
    SELECT team, tier,
           CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a = b THEN 0 ELSE (b - a) / greatest(a, b) END AS score
    FROM (
        SELECT team, tier, min(distance) FILTER (tier = other_tier) AS a,
               min(distance) FILTER (tier <> other_tier) AS b
        FROM mean_distances GROUP BY team, tier
    )
"""

_MEAN_PROFILE = f"[{', '.join(f'avg(profile[{index + 1}])' for index in range(len(PROFILE_COLUMNS)))}]"


def _nearest_centre_sql(profiles_table: str, centres_table: str) -> str:
    return f"""
        SELECT *, list_distance(profile, centre) ** 2 AS squared_distance FROM {profiles_table}, {centres_table}
        QUALIFY row_number() OVER (PARTITION BY team ORDER BY squared_distance, cluster) = 1
    """


_KMEANS_ITERATION_CTES = ", ".join(f"""centres_{iteration + 1} AS MATERIALIZED (
        SELECT cluster, coalesce(mean, centre) AS centre FROM centres_{iteration}
        LEFT JOIN (
            SELECT cluster, {_MEAN_PROFILE} AS mean
            FROM ({_nearest_centre_sql("profiles", f"centres_{iteration}")}) GROUP BY cluster
        ) USING (cluster)
    )""" for iteration in range(20))
_FIXED_START_CENTRES = f"""
    {_TIERED_PROFILES},
    centres_0 AS MATERIALIZED (SELECT tier AS cluster, {_MEAN_PROFILE} AS centre FROM profiles GROUP BY tier),
    {_KMEANS_ITERATION_CTES}
"""

KMEANS_FIXED_START = f"""
    WITH {_FIXED_START_CENTRES}
    SELECT team, cluster, squared_distance FROM ({_nearest_centre_sql("profiles", "centres_20")})
"""

ASSIGN_NEW_TEAMS = f"""
    WITH {_FIXED_START_CENTRES},
    newcomers AS (
        SELECT team, [{_format_profile_columns(_MIN_MAX_TEMPLATE)}] AS profile,
               {_format_profile_columns("{x} NOT BETWEEN low_{x} AND high_{x}", " OR ")} AS out_of_range
        FROM ({_MIN_MAX_BOUNDS}), (
            WITH matches AS (SELECT path AS season_id, match_seq AS line_no, * FROM ({SEASON_ARCHIVE_LOAD}))
            {TEAM_TOTALS}
        )
    )
    SELECT team, cluster, squared_distance, out_of_range FROM ({_nearest_centre_sql("newcomers", "centres_20")})
"""
