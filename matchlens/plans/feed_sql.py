"""DuckDB SQL for the final state after applying the result feed. Expects a view named after each input table."""

from matchlens.plans.history_sql import LATEST_TEAM_STATES
from matchlens.plans.teams_sql import TEAM_TOTALS
from matchlens.plans.training_sql import TRAINING_TABLE
from matchlens.schema import MATCH_COLUMNS

_VALUE_COLUMNS = ", ".join(MATCH_COLUMNS)

_LATEST_MESSAGES = """
    SELECT * FROM result_feed
    QUALIFY row_number() OVER (PARTITION BY season_id, line_no ORDER BY sent_at DESC, message_id DESC) = 1
"""

CURRENT_RESULTS = f"SELECT season_id, line_no, message_id, {_VALUE_COLUMNS} FROM ({_LATEST_MESSAGES}) WHERE NOT withdrawn"

MERGE_RESULT_FEED = f"""
    SELECT season_id, line_no, {_VALUE_COLUMNS}, 'kept' AS origin
    FROM matches ANTI JOIN result_feed USING (season_id, line_no)
    UNION ALL
    SELECT season_id, line_no, {_VALUE_COLUMNS}, 'updated'
    FROM ({CURRENT_RESULTS}) SEMI JOIN matches USING (season_id, line_no)
    UNION ALL
    SELECT season_id, line_no, {_VALUE_COLUMNS}, 'inserted'
    FROM ({CURRENT_RESULTS}) ANTI JOIN matches USING (season_id, line_no)
"""


def _with_merged_matches(query: str) -> str:
    return f"""
        WITH merged AS MATERIALIZED ({MERGE_RESULT_FEED})
        SELECT * FROM (WITH matches AS (SELECT * FROM merged) SELECT * FROM ({query}))
    """


MERGED_TEAM_TOTALS = _with_merged_matches(TEAM_TOTALS)

MERGED_TEAM_FORM = _with_merged_matches(LATEST_TEAM_STATES)

TRAINING_TABLE_CHANGES = f"""
    SELECT season_id, line_no,
           CASE WHEN stored.ftr IS NULL THEN 'insert' WHEN fresh.ftr IS NULL THEN 'delete'
                ELSE 'update' END AS change,
           fresh.* EXCLUDE (season_id, line_no)
    FROM ({TRAINING_TABLE}) stored FULL JOIN ({_with_merged_matches(TRAINING_TABLE)}) fresh USING (season_id, line_no)
    WHERE stored IS DISTINCT FROM fresh
"""

WEEKLY_WIN_RATES = f"""
    SELECT date_trunc('week', make_timestamp(epoch_us(played_at)))::DATE AS week_start, count(*) AS matches,
           count(*) FILTER (result = 'H') / count(*) AS home_win_rate,
           count(*) FILTER (result = 'A') / count(*) AS away_win_rate
    FROM ({_LATEST_MESSAGES}) WHERE NOT withdrawn AND played_at IS NOT NULL GROUP BY week_start
"""

SEASON_COMPLETION = f"""
    SELECT *, CASE WHEN rows_before = 380 AND rows_after = 380 THEN 'complete'
                   WHEN rows_after = 380 THEN 'completed' WHEN rows_before = 380 THEN 'reopened'
                   ELSE 'incomplete' END AS status
    FROM (
        SELECT season_id, coalesce(stored, 0) AS rows_before, coalesce(merged, 0) AS rows_after
        FROM (SELECT DISTINCT season_id FROM result_feed)
        LEFT JOIN (SELECT season_id, count(*) AS stored FROM matches GROUP BY ALL) USING (season_id)
        LEFT JOIN (SELECT season_id, count(*) AS merged FROM ({MERGE_RESULT_FEED}) GROUP BY ALL) USING (season_id)
    )
"""
