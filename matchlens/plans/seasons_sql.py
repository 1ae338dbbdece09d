"""DuckDB SQL for the season queries. Expects a view named after each input table."""

SEASON_VALIDATION = """
    WITH sides AS (
        SELECT season_id, home_team AS team, true AS at_home FROM matches
        UNION ALL SELECT season_id, away_team, false FROM matches
    ), line_ups AS (
        SELECT season_id, count(team) AS teams, bool_or(team IS NULL OR games <> 38 OR NOT hosts) AS irregular
        FROM (SELECT season_id, team, count(*) AS games, bool_or(at_home) AS hosts FROM sides GROUP BY ALL)
        GROUP BY season_id
    ), sizes AS (
        SELECT season_id, count(*) AS match_rows, bool_or(home_goals IS NULL OR away_goals IS NULL) AS unscored
        FROM matches GROUP BY season_id
    )
    SELECT season_id, match_rows, teams,
           CASE WHEN match_rows <> 380 THEN 'row_count' WHEN irregular THEN 'teams'
                WHEN unscored THEN 'goals' ELSE 'usable' END AS status
    FROM sizes JOIN line_ups USING (season_id)
"""

VALID_SEASON_IDS = (
    f"SELECT season_id FROM ({SEASON_VALIDATION}) WHERE status = 'usable'"
)

MATCH_VALIDATION = """
    SELECT * FROM (
        SELECT season_id, line_no, unnest([
            CASE WHEN match_date IS NULL THEN 'missing_date' END,
            CASE WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team' END,
            CASE WHEN home_goals IS NULL OR away_goals IS NULL THEN 'missing_goals' END,
            CASE WHEN home_shots IS NULL OR away_shots IS NULL OR home_shots_on_target IS NULL
                      OR away_shots_on_target IS NULL THEN 'missing_shots' END,
            CASE WHEN result IS NULL OR result NOT IN ('H', 'D', 'A') THEN 'unknown_result' END,
            CASE WHEN result = 'H' AND home_goals <= away_goals OR result = 'D' AND home_goals <> away_goals
                      OR result = 'A' AND home_goals >= away_goals THEN 'result_conflict' END
        ]) AS problem
        FROM matches
    ) WHERE problem IS NOT NULL
"""

DUPLICATE_MATCHES = """
    SELECT season_id, match_date, home_team, away_team, count(*) AS copies,
           min(line_no) AS first_line_no, max(line_no) AS last_line_no,
           count(DISTINCT (result, home_goals, away_goals, home_shots, away_shots,
                           home_shots_on_target, away_shots_on_target)) > 1 AS conflicting
    FROM matches WHERE home_team IS NOT NULL AND away_team IS NOT NULL
    GROUP BY season_id, match_date, home_team, away_team HAVING count(*) > 1
"""

COMPLETE_SEASON_MATCHES = """
    SELECT season_id, line_no, home_team, away_team, home_goals, away_goals, result
    FROM matches QUALIFY count(*) OVER (PARTITION BY season_id) = 380
"""

MATCH_WEEKS = """
    SELECT season_id, line_no, row_number() OVER (PARTITION BY season_id ORDER BY line_no) - 1 AS match_seq,
           match_seq // 10 + 1 AS mw
    FROM matches
"""

SEASON_FIRST_LAST_MATCHES = """
    SELECT season_id, 'first' AS edge, line_no, home_team, away_team, home_goals, away_goals, result
    FROM matches QUALIFY row_number() OVER (PARTITION BY season_id ORDER BY line_no) <= 5
    UNION ALL
    SELECT season_id, 'last', line_no, home_team, away_team, home_goals, away_goals, result
    FROM matches QUALIFY row_number() OVER (PARTITION BY season_id ORDER BY line_no DESC) <= 5
"""

SEASON_TEAMS = """
    SELECT season_id, row_number() OVER (PARTITION BY season_id ORDER BY min(line_no)) AS team_no, home_team
    FROM matches GROUP BY season_id, home_team
"""

HOME_WINS_OF_2022 = """
    SELECT season_id, line_no, league, home_team, away_team, home_goals, away_goals, result
    FROM matches JOIN seasons USING (season_id) WHERE start_year = 2022 AND result = 'H'
"""

TEAM_HOME_GOALS = f"""
    SELECT season_id, count(*) FILTER (hosts) AS home_games,
           CASE WHEN count(*) FILTER (hosts AND goals IS NULL) = 0
                THEN coalesce(sum(goals) FILTER (hosts), 0) END::BIGINT AS home_goals
    FROM (
        SELECT season_id, home_team = 'Quillmere Athletic' AS hosts, home_goals AS goals
        FROM ({COMPLETE_SEASON_MATCHES})
    ) GROUP BY season_id
"""

HOME_GOALS_BY_TEAM = f"""
    SELECT season_id, home_team, coalesce(sum(home_goals), 0)::BIGINT AS home_goals
    FROM ({COMPLETE_SEASON_MATCHES}) WHERE home_team IS NOT NULL GROUP BY season_id, home_team
"""

_SEASON_RATES = """
    SELECT season_id, count(*) AS match_rows,
           count(*) FILTER (result = 'H') / count(*) AS home_win_rate,
           count(*) FILTER (result = 'A') / count(*) AS away_win_rate
    FROM matches GROUP BY season_id
"""

SEASON_WIN_RATES = f"""
    SELECT season_id, home_win_rate, away_win_rate, avg(home_win_rate) OVER () AS mean_home_win_rate
    FROM ({_SEASON_RATES}) WHERE match_rows = 380
"""

LEAGUE_WIN_RATES = f"""
    SELECT league, count(*) AS season_count, sum(match_rows)::BIGINT AS match_rows,
           avg(home_win_rate) AS mean_home_win_rate, avg(away_win_rate) AS mean_away_win_rate
    FROM ({_SEASON_RATES}) LEFT JOIN seasons USING (season_id) GROUP BY league
"""

EXACT_TEAM_COUNTS = """
    SELECT start_year, count(*) AS match_rows,
           len(list_distinct(list(home_team) || list(away_team))) AS teams,
           count(DISTINCT (home_team, away_team)) FILTER (home_team IS NOT NULL AND away_team IS NOT NULL)
               AS pairings
    FROM matches LEFT JOIN seasons USING (season_id) GROUP BY start_year
"""
