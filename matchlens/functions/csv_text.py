"""Column expressions for parsing and formatting season CSV files: paths, lines, fields and numbers.

Spark's CSV reader maps all files to one header by position and does not report a line's field count.
Season files have differing headers, and lines with too many fields must be rejected, so they are parsed here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

CSV_SUFFIX = ".csv"
# The default season label is the first four characters of the file name.
SEASON_PATTERN = r"(?s)\A(.{0,4})"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Matches a field and its leading comma. Commas are literal from an opening quote to the closing quote or end of line.
FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+"?)?[^,]*)'
QUOTED_TEXT_PATTERN = r'\A"((?:[^"]++|"")*+)"?'
NEEDS_QUOTES_PATTERN = r'[,"\r\n]|\A[\x00-\x20]|[\x00-\x20]\z'
COUNT_PATTERN = r"\A[0-9]{1,9}\z"
INTEGER_PATTERN = r"\A-?[0-9]{1,9}\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
# Inferred column types, ordered from narrowest to widest.
INFERRED_TYPES = ["int", "double", "string"]


def is_season_file(path: Column) -> Column:
    """Check whether the path ends in ``.csv`` (case-sensitive)."""
    return path.endswith(CSV_SUFFIX)


def file_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def folder_name(path: Column) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def extract_season_label(path: Column, pattern: str = SEASON_PATTERN) -> Column:
    """Extract the first capture group of ``pattern`` from the file name."""
    return regexp_extract(file_name(path), pattern, 1)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark from ``text``."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_lines(content: Column) -> Column:
    """Split file content on LF or CRLF, removing the line endings and any leading byte-order mark."""
    return split(replace(strip_byte_order_mark(content), lit("\r\n"), lit("\n")), "\n")


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, QUOTED_TEXT_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_replace(field, QUOTED_TEXT_PATTERN, "")
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Most lines have no quotes and use a plain comma split."""
    parsed_fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(FIELD_PATTERN)), _unquote
    )
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))


def parse_text(field: Column) -> Column:
    """Return the field unchanged, or null if it is empty."""
    return when(field != "", field)


def parse_count(field: Column) -> Column:
    """Parse a field of one to nine digits as an integer. Any other value becomes null."""
    return when(field.rlike(COUNT_PATTERN), field.try_cast("int"))


def infer_type_rank(field: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent a non-empty field."""
    return (
        when(field.rlike(INTEGER_PATTERN), 0)
        .when(field.rlike(DECIMAL_PATTERN), 1)
        .otherwise(2)
    )


def format_csv_field(value: Column) -> Column:
    """Format text as a single-line CSV field, replacing line breaks with spaces and quoting where needed."""
    single_line = regexp_replace(value, r"[\r\n]", " ")
    quoted = concat(lit('"'), replace(single_line, lit('"'), lit('""')), lit('"'))
    return when(value.rlike(NEEDS_QUOTES_PATTERN), quoted).otherwise(value)
