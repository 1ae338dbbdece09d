"""DuckDB SQL for the season file queries. Expects a view named after each input table."""

_CSV_FILES = r"""
    SELECT path, content, left(regexp_extract(path, '[^/]*$'), 4) AS season
    FROM season_files WHERE suffix(path, '.csv')
"""

_NON_EMPTY_LINES = rf"""
    WITH split AS (
        SELECT path, season, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM ({_CSV_FILES})
    ), lines AS (
        SELECT path, season, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no FROM split
    )
    SELECT *,
           row_number() OVER (PARTITION BY path ORDER BY line_no) = 1 AS is_header,
           [CASE WHEN field LIKE '"%'
                 THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                      || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
                 ELSE field END
            FOR field IN regexp_extract_all(',' || line_text, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)] AS fields
    FROM lines WHERE regexp_matches(line_text, '[^ \t]')
"""

_PARSED_CTES = f"""
    filled AS MATERIALIZED ({_NON_EMPTY_LINES}),
    headers AS (SELECT path, line_text AS header, fields AS names FROM filled WHERE is_header),
    data_lines AS (
        SELECT filled.*, names, len(fields) <= len(names) AS kept
        FROM filled JOIN headers USING (path) WHERE NOT is_header
    )
"""


def _text_field_sql(header: str) -> str:
    return f"nullif(fields[list_position(names, '{header}')], '')"


def _int_field_sql(header: str) -> str:
    return f"CASE WHEN regexp_full_match({_text_field_sql(header)}, '[0-9]{{1,9}}') THEN {_text_field_sql(header)}::INT END"


SEASON_ARCHIVE_LOAD = f"""
    WITH {_PARSED_CTES}
    SELECT path, season, row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS match_seq,
           {_text_field_sql("Date")} AS match_date, {_text_field_sql("HomeTeam")} AS home_team, {_text_field_sql("AwayTeam")} AS away_team,
           {_int_field_sql("FTHG")} AS home_goals, {_int_field_sql("FTAG")} AS away_goals, {_text_field_sql("FTR")} AS result,
           {_int_field_sql("HS")} AS home_shots, {_int_field_sql("AS")} AS away_shots,
           {_int_field_sql("HST")} AS home_shots_on_target, {_int_field_sql("AST")} AS away_shots_on_target
    FROM data_lines WHERE kept
"""

SEASON_BASELINE_REPORT = f"""
    SELECT *, avg(home_win_rate) OVER () AS mean_home_win_rate
    FROM (
        SELECT path, season,
               count(*) FILTER (result = 'H') / 380 AS home_win_rate,
               count(*) FILTER (result = 'A') / 380 AS away_win_rate
        FROM ({SEASON_ARCHIVE_LOAD}) GROUP BY path, season HAVING count(*) = 380
    )
"""

SEASON_FILE_LISTING = f"""
    SELECT path, folder, file_name, season,
           row_number() OVER (PARTITION BY folder ORDER BY file_name) AS file_no,
           strlen(content) AS size_bytes,
           count(*) OVER (PARTITION BY folder, season) > 1 AS label_clash
    FROM (
        SELECT *, regexp_extract(path, '^(.*)/', 1) AS folder, regexp_extract(path, '[^/]*$') AS file_name
        FROM ({_CSV_FILES})
    )
"""

CSV_SCHEMA_INFERENCE = rf"""
    WITH {_PARSED_CTES},
    named AS (SELECT DISTINCT path, unnest(names) AS column_name FROM headers),
    cells AS (
        SELECT named.path, column_name, nullif(fields[list_position(names, column_name)], '') AS cell
        FROM named LEFT JOIN (SELECT * FROM data_lines WHERE kept) USING (path) WHERE column_name <> ''
    )
    SELECT column_name, count(DISTINCT path) AS files, count(cell) AS filled_values,
           CASE WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,9}}')) THEN 'int'
                WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM cells GROUP BY column_name
"""

CSV_HEADER_LAYOUTS = f"""
    WITH {_PARSED_CTES},
    layouts AS (
        SELECT header, names, count(*) AS files,
               [name FOR name IN ['Date', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG', 'FTR', 'HS', 'AS', 'HST', 'AST']
                IF NOT list_contains(names, name)] AS missing
        FROM headers GROUP BY header, names
    )
    SELECT header, len(names)::INT AS header_fields, files,
           coalesce(array_to_string(missing, ','), '') AS missing_columns,
           len(missing) = 0 AS fits_clustering,
           list_has_all(names, ['HomeTeam', 'AwayTeam', 'FTHG', 'FTAG', 'FTR']) AS fits_prediction
    FROM layouts
"""

_HAS_INVALID_NUMBER = " OR ".join(
    f"({_text_field_sql(header)} IS NOT NULL AND {_int_field_sql(header)} IS NULL)"
    for header in ("FTHG", "FTAG", "HS", "AS", "HST", "AST")
)

CSV_BAD_LINES = f"""
    WITH {_PARSED_CTES}
    SELECT path, line_no,
           CASE WHEN len(fields) > len(names) THEN 'too_long'
                WHEN len(fields) < len(names) THEN 'too_short'
                WHEN array_to_string(fields, '') = '' THEN 'no_values'
                WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number' END AS problem,
           len(fields)::INT AS line_fields, len(names)::INT AS header_fields, line_text
    FROM data_lines WHERE problem IS NOT NULL
"""

SEASON_SHAPES = f"""
    WITH {_PARSED_CTES},
    shapes AS (
        SELECT path, season, coalesce(match_rows, 0) AS match_rows, coalesce(len(names), 0)::INT AS header_fields
        FROM ({_CSV_FILES})
        LEFT JOIN headers USING (path)
        LEFT JOIN (SELECT path, count(*) AS match_rows FROM data_lines WHERE kept GROUP BY path) USING (path)
    )
    SELECT *, match_rows = 380 AS complete,
           match_rows = 380 AND header_fields = max(header_fields) FILTER (match_rows = 380) OVER () AS widest
    FROM shapes
"""

LOAD_REPORT = f"""
    WITH {_PARSED_CTES}
    SELECT path, season, count(*) FILTER (kept) AS match_rows, count(*) FILTER (NOT kept) AS rejected_lines,
           count(*) FILTER (kept AND {_text_field_sql("FTR")} = 'H') AS home_wins,
           count(*) FILTER (kept) = 380 AS complete
    FROM data_lines GROUP BY path, season
"""


def _replace_newlines_sql(column: str) -> str:
    return rf"nullif(regexp_replace({column}, '[\r\n]', ' ', 'g'), '') AS {column}"


_EXPORTED_COLUMNS = f"""
    {_replace_newlines_sql("match_date")}, {_replace_newlines_sql("home_team")}, {_replace_newlines_sql("away_team")},
    home_goals, away_goals, {_replace_newlines_sql("result")},
    home_shots, away_shots, home_shots_on_target, away_shots_on_target
"""

SEASON_CSV_EXPORT = f"""
    SELECT season_id, row_number() OVER (PARTITION BY season_id ORDER BY line_no) - 1 AS match_seq, {_EXPORTED_COLUMNS}
    FROM matches
"""

CSV_SCAN_INFERRED = f"SELECT season_id, line_no, {_EXPORTED_COLUMNS} FROM matches"
