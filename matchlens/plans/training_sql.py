"""DuckDB SQL for the training table and its summary statistics, run against views named after the tables."""

from matchlens.plans.archive_sql import SEASON_ARCHIVE_LOAD
from matchlens.plans.history_sql import PREMATCH_FEATURES
from matchlens.schema import FEATURE_COLUMNS, INDICATORS, RATE_COLUMNS

TRAINING_TABLE = f"""
    SELECT season_id, line_no, CASE WHEN result = 'H' THEN 'H' ELSE 'NH' END AS ftr,
           htgd / mw AS htgd, atgd / mw AS atgd, htp / mw AS htp, atp / mw AS atp, hm1, am1, hm2, am2, hm3, am3
    FROM ({PREMATCH_FEATURES}) WHERE mw > 3
"""

# Training rows from the season files, keyed by path and row position instead of the match key assigned on load.
ARCHIVE_TRAINING_ROWS = f"""
    WITH matches AS MATERIALIZED (SELECT path AS season_id, match_seq AS line_no, * FROM ({SEASON_ARCHIVE_LOAD}))
    SELECT season_id AS path, line_no AS match_seq, * EXCLUDE (season_id, line_no) FROM ({TRAINING_TABLE})
"""

DATASET_SUMMARY = f"""
    SELECT count(*) AS matches, 10 AS features, count(*) FILTER (ftr = 'H') AS home_wins,
           100 * avg((ftr = 'H')::INT) AS home_win_percent
    FROM ({TRAINING_TABLE})
"""

FORM_HOME_WIN_RATES = f"""
    SELECT hm1 || hm2 || hm3 AS home_form, am1 || am2 || am3 AS away_form, count(*) AS matches,
           count(*) FILTER (ftr = 'H') AS home_wins, avg((ftr = 'H')::INT) AS home_win_rate
    FROM ({TRAINING_TABLE}) GROUP BY home_form, away_form
"""

_RULE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule,
               count(*) FILTER ({predicate} AND ftr = 'H') AS tp, count(*) FILTER ({predicate} AND ftr = 'NH') AS fp,
               count(*) FILTER (NOT {predicate} AND ftr = 'H') AS fn, count(*) FILTER (NOT {predicate} AND ftr = 'NH') AS tn
        FROM training"""
    for rule, predicate in [
        ("always_home", "true"),
        ("never_home", "false"),
        ("more_points", "htp > atp"),
        ("better_goal_diff", "htgd > atgd"),
    ]
)

BASELINE_RULE_METRICS = f"""
    WITH training AS MATERIALIZED ({TRAINING_TABLE})
    SELECT *, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy
    FROM ({_RULE_COUNTS})
"""

MINMAX_GOAL_DIFFERENCE = f"""
    SELECT season_id, line_no, htgd,
           (htgd - min(htgd) OVER ()) / nullif(max(htgd) OVER () - min(htgd) OVER (), 0) AS htgd_scaled
    FROM ({TRAINING_TABLE})
"""

_Z_SCORES = ", ".join(
    f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0
             ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}"""
    for name in RATE_COLUMNS
)
_INDICATORS = ", ".join(
    f"({column} = '{outcome}')::INT AS {name}"
    for name, (column, outcome) in INDICATORS.items()
)

DESIGN_MATRIX = f"""
    SELECT season_id, line_no, {_Z_SCORES}, {_INDICATORS}, (ftr = 'H')::INT AS label FROM ({TRAINING_TABLE})
"""

STRATIFIED_SPLIT = f"""
    WITH ranked AS (
        SELECT *, count(*) OVER () AS n, (3 * n + 9) // 10 AS tests,
               (2 * tests * sum(label) OVER () + n - 1) // (2 * n) AS positive_tests,
               row_number() OVER (PARTITION BY label
                                  ORDER BY md5('2:' || season_id || ':' || line_no), season_id, line_no) AS place
        FROM (SELECT season_id, line_no, (ftr = 'H')::INT AS label FROM ({TRAINING_TABLE}))
    )
    SELECT season_id, line_no, label,
           CASE WHEN place <= if(label = 1, positive_tests, tests - positive_tests)
                THEN 'test' ELSE 'train' END AS split
    FROM ranked
"""

_CORRELATION_COLUMNS = [*FEATURE_COLUMNS, "label"]
_ALL_CORRELATIONS = ", ".join(
    f"corr({a}, {b})" for a in _CORRELATION_COLUMNS for b in _CORRELATION_COLUMNS
)

_INDEXED_CORRELATIONS = f"""
    SELECT (cell - 1) // {len(_CORRELATION_COLUMNS)} + 1 AS index_a, (cell - 1) % {len(_CORRELATION_COLUMNS)} + 1 AS index_b,
           {_CORRELATION_COLUMNS}[index_a] AS feature_a, {_CORRELATION_COLUMNS}[index_b] AS feature_b,
           CASE WHEN isfinite(value) THEN value END AS r
    FROM (
        SELECT unnest(cells) AS value, generate_subscripts(cells, 1) AS cell
        FROM (SELECT [{_ALL_CORRELATIONS}] AS cells FROM ({DESIGN_MATRIX}))
    )
"""

CORRELATION_MATRIX = f"SELECT feature_a, feature_b, r FROM ({_INDEXED_CORRELATIONS})"

_TOP_TEN_FEATURES = """
    SELECT feature_a AS feature, (row_number() OVER (ORDER BY round(abs(r), 12) DESC, index_a))::INT AS place, r
    FROM correlations WHERE feature_b = 'label' AND r IS NOT NULL QUALIFY place <= 10
"""

TOP_CORRELATED_FEATURES = (
    f"WITH correlations AS ({_INDEXED_CORRELATIONS}) {_TOP_TEN_FEATURES}"
)

TOP_CORRELATION_MATRIX = f"""
    WITH correlations AS MATERIALIZED ({_INDEXED_CORRELATIONS}), top_ten AS ({_TOP_TEN_FEATURES})
    SELECT feature_a, feature_b, a.place AS place_a, b.place AS place_b, correlations.r
    FROM correlations JOIN top_ten a ON a.feature = feature_a JOIN top_ten b ON b.feature = feature_b
"""

COLLINEAR_FEATURES = f"""
    SELECT feature_a AS feature, max(abs(r)) FILTER (index_b < index_a) AS max_abs_r,
           coalesce(max_abs_r > 0.9, false) AS dropped
    FROM ({_INDEXED_CORRELATIONS}) WHERE feature_a <> 'label' GROUP BY feature_a
"""
