"""DuckDB SQL for the game log, standings and pre-match features. Expects a view named after each input table."""

from matchlens.plans.seasons_sql import MATCH_WEEKS, VALID_SEASON_IDS

TEAM_GAME_LOG = """
    WITH sides AS (
        SELECT season_id, line_no, 'home' AS side, home_team AS team,
               CASE result WHEN 'H' THEN 'W' WHEN 'A' THEN 'L' ELSE 'D' END AS outcome,
               home_goals::BIGINT - away_goals AS goal_diff
        FROM matches
        UNION ALL
        SELECT season_id, line_no, 'away', away_team,
               CASE result WHEN 'A' THEN 'W' WHEN 'H' THEN 'L' ELSE 'D' END, away_goals::BIGINT - home_goals
        FROM matches
    )
    SELECT season_id, line_no, side, team, count(*) OVER so_far AS game_no, outcome, goal_diff,
           (sum(CASE outcome WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) OVER so_far)::BIGINT AS total_points,
           CASE WHEN count(goal_diff) OVER so_far = count(*) OVER so_far
                THEN sum(goal_diff) OVER so_far END::BIGINT AS total_goal_diff
    FROM sides WHERE team IS NOT NULL
    WINDOW so_far AS (PARTITION BY season_id, team ORDER BY line_no, side = 'away' ROWS UNBOUNDED PRECEDING)
"""

_TEAM_STATES = f"""
    SELECT *, outcome AS m1, lag(outcome, 1, 'M') OVER games AS m2, lag(outcome, 2, 'M') OVER games AS m3
    FROM ({TEAM_GAME_LOG}) WINDOW games AS (PARTITION BY season_id, team ORDER BY game_no)
"""

_VALID_GAME_LOG = (
    f"SELECT * FROM ({TEAM_GAME_LOG}) WHERE season_id IN ({VALID_SEASON_IDS})"
)

TEAM_FORM_STRINGS = f"""
    SELECT season_id, team, game_no, CASE WHEN game_no < 3 THEN m1 ELSE m1 || m2 || m3 END AS form
    FROM ({_TEAM_STATES})
"""

LATEST_TEAM_STATES = f"""
    SELECT season_id, team, game_no AS games, total_points, total_goal_diff, m1 || m2 || m3 AS form
    FROM ({_TEAM_STATES}) QUALIFY game_no = max(game_no) OVER (PARTITION BY season_id, team)
"""

TEAM_GAME_MATRIX = f"""
    SELECT season_id, team, string_agg(outcome, '' ORDER BY game_no) AS outcomes,
           [0] || list(total_points ORDER BY game_no) AS running_points,
           [0] || list(total_goal_diff ORDER BY game_no) AS running_goal_diff
    FROM ({_VALID_GAME_LOG}) GROUP BY season_id, team
"""

SEASON_STANDINGS = f"""
    SELECT *, rank() OVER (PARTITION BY season_id ORDER BY points DESC, goal_diff DESC) AS place
    FROM (
        SELECT season_id, team, count(*) AS games, count(*) FILTER (outcome = 'W') AS wins,
               count(*) FILTER (outcome = 'D') AS draws, count(*) FILTER (outcome = 'L') AS losses,
               max(total_points) AS points, coalesce(sum(goal_diff), 0)::BIGINT AS goal_diff
        FROM ({TEAM_GAME_LOG}) GROUP BY season_id, team
    )
"""

STANDINGS_BY_GAME = f"""
    SELECT *, lag(place) OVER (PARTITION BY season_id, team ORDER BY game_no) - place AS places_gained
    FROM (
        SELECT season_id, team, game_no, total_points, total_goal_diff,
               (rank() OVER (PARTITION BY season_id, game_no
                             ORDER BY total_points DESC, total_goal_diff DESC))::INT AS place
        FROM ({_VALID_GAME_LOG})
    )
"""

PREMATCH_FEATURES = f"""
    WITH states AS MATERIALIZED ({_TEAM_STATES})
    SELECT m.season_id, m.line_no, home_team, away_team, result, mw,
           coalesce(h.total_goal_diff, 0) AS htgd, coalesce(a.total_goal_diff, 0) AS atgd,
           coalesce(h.total_points, 0) AS htp, coalesce(a.total_points, 0) AS atp,
           coalesce(h.m1, 'M') AS hm1, coalesce(a.m1, 'M') AS am1, coalesce(h.m2, 'M') AS hm2,
           coalesce(a.m2, 'M') AS am2, coalesce(h.m3, 'M') AS hm3, coalesce(a.m3, 'M') AS am3
    FROM (SELECT * FROM matches JOIN ({MATCH_WEEKS}) USING (season_id, line_no)) m
    LEFT JOIN states h ON h.season_id = m.season_id AND h.team = home_team AND h.game_no = mw - 1
    LEFT JOIN states a ON a.season_id = m.season_id AND a.team = away_team AND a.game_no = mw - 1
    WHERE m.season_id IN ({VALID_SEASON_IDS})
"""

PREMATCH_FEATURES_PREVIOUS_GAME = f"""
    WITH earlier AS MATERIALIZED (
        SELECT season_id, line_no, side,
               CASE WHEN game_no = 1 THEN 0 ELSE lag(total_goal_diff) OVER games END AS goal_diff,
               lag(total_points, 1, 0) OVER games AS points, lag(outcome, 1, 'M') OVER games AS m1,
               lag(outcome, 2, 'M') OVER games AS m2, lag(outcome, 3, 'M') OVER games AS m3
        FROM ({TEAM_GAME_LOG}) WINDOW games AS (PARTITION BY season_id, team ORDER BY game_no)
    )
    SELECT season_id, line_no, home_team, away_team, result, mw,
           h.goal_diff AS htgd, a.goal_diff AS atgd, h.points AS htp, a.points AS atp,
           h.m1 AS hm1, a.m1 AS am1, h.m2 AS hm2, a.m2 AS am2, h.m3 AS hm3, a.m3 AS am3
    FROM matches JOIN ({MATCH_WEEKS}) USING (season_id, line_no)
    LEFT JOIN (SELECT * FROM earlier WHERE side = 'home') h USING (season_id, line_no)
    LEFT JOIN (SELECT * FROM earlier WHERE side = 'away') a USING (season_id, line_no)
"""

WEEK_LOOKUP_AUDIT = f"""
    SELECT season_id, line_no, side, team, mw, game_no,
           CASE WHEN game_no < mw THEN 'leak' ELSE 'stale' END AS problem
    FROM ({_VALID_GAME_LOG}) JOIN ({MATCH_WEEKS}) USING (season_id, line_no) WHERE game_no <> mw
"""

UPCOMING_MATCH_FEATURES = f"""
    WITH latest AS MATERIALIZED ({LATEST_TEAM_STATES})
    SELECT fixture_id, coalesce(h.games, 0) AS home_games, coalesce(a.games, 0) AS away_games,
           CASE WHEN h.games IS NULL THEN 0 ELSE h.total_goal_diff / (h.games + 1) END AS htgd,
           CASE WHEN a.games IS NULL THEN 0 ELSE a.total_goal_diff / (a.games + 1) END AS atgd,
           coalesce(h.total_points / (h.games + 1), 0) AS htp, coalesce(a.total_points / (a.games + 1), 0) AS atp,
           coalesce(h.form[1], 'M') AS hm1, coalesce(a.form[1], 'M') AS am1, coalesce(h.form[2], 'M') AS hm2,
           coalesce(a.form[2], 'M') AS am2, coalesce(h.form[3], 'M') AS hm3, coalesce(a.form[3], 'M') AS am3
    FROM upcoming_matches u
    LEFT JOIN latest h ON h.season_id = u.season_id AND h.team = u.home_team
    LEFT JOIN latest a ON a.season_id = u.season_id AND a.team = u.away_team
"""
