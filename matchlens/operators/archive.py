"""File inventory, schema and data quality reports for an archive of season files."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from matchlens.functions import csv_text
from matchlens.functions.results import result_is
from matchlens.operators.ordering import add_row_number
from matchlens.schema import (
    COUNT_COLUMNS,
    CSV_COLUMNS,
    SCORE_COLUMNS,
    STANDARD_LEAGUE,
    LeagueFormat,
)
from matchlens.sources.scratch import materialize
from matchlens.sources.season_files import SeasonArchive, match_field


def list_season_files(
    files: DataFrame, season_pattern: str = csv_text.SEASON_PATTERN
) -> DataFrame:
    """List season files, numbered by name within each folder, and flag duplicate season labels in a folder."""
    path = col("path")
    season_files = files.filter(csv_text.is_season_file(path)).withColumns(
        {
            "folder": csv_text.folder_name(path),
            "file_name": csv_text.file_name(path),
            "season": csv_text.extract_season_label(path, season_pattern),
        }
    )
    # Join back on path rather than label, so that a very common label does not skew the join.
    label_counts = season_files.groupBy("folder", "season").agg(
        count("*").alias("holders"), F.min(path).alias("path")
    )
    unique_label_files = label_counts.filter("holders = 1").select("path", "holders")
    return (
        add_row_number(season_files, ["folder"], ["file_name"], "position")
        .join(unique_label_files, "path", "left")
        .withColumns({"file_no": col("position") + 1, "label_clash": isnull("holders")})
        .select(
            "path",
            "folder",
            "file_name",
            "season",
            "file_no",
            "size_bytes",
            "label_clash",
        )
    )


def infer_schema(archive: SeasonArchive) -> DataFrame:
    """Return the file count, non-empty value count and narrowest compatible type for each column name."""
    column_names = archive.headers.select(
        explode(array_distinct("header")).alias("column_name")
    )
    file_counts = (
        column_names.filter("column_name != ''")
        .groupBy("column_name")
        .agg(count("*").alias("files"))
    )
    value_stats = (
        archive.lines.filter("match_seq IS NOT NULL")
        .select("header", posexplode("fields").alias("index", "field"))
        .filter("field != ''")
        .groupBy(get("header", "index").alias("column_name"))
        .agg(
            count("*").alias("filled_values"),
            F.max(csv_text.infer_type_rank(col("field"))).alias("rank"),
        )
    )
    return file_counts.join(value_stats, "column_name", "left").select(
        "column_name",
        "files",
        coalesce("filled_values", lit(0)).alias("filled_values"),
        coalesce(get(lit(csv_text.INFERRED_TYPES), "rank"), lit("string")).alias(
            "inferred_type"
        ),
    )


def summarise_header_layouts(archive: SeasonArchive) -> DataFrame:
    """Return the file count, missing match columns and supported jobs for each distinct header line."""
    required_for_prediction = [
        header for header, name in CSV_COLUMNS.items() if name in SCORE_COLUMNS
    ]
    missing_columns = array_except(lit(list(CSV_COLUMNS)), col("names"))
    return (
        archive.headers.groupBy("header_text", col("header").alias("names"))
        .agg(count("header_text").alias("files"))
        .filter("files > 0")
        .select(
            col("header_text").alias("header"),
            size("names").alias("header_fields"),
            "files",
            array_join(missing_columns, ",").alias("missing_columns"),
            (size(missing_columns) == 0).alias("fits_clustering"),
            (~arrays_overlap(missing_columns, lit(required_for_prediction))).alias(
                "fits_prediction"
            ),
        )
    )


def find_malformed_lines(archive: SeasonArchive) -> DataFrame:
    """Return every malformed data line with its path, line number and the first ``problem`` that applies."""
    line_fields = size("fields")
    header_fields = size("header")
    count_fields = (csv_text.parse_text(match_field(name)) for name in COUNT_COLUMNS)
    has_invalid_number = reduce(
        or_, (~field.rlike(csv_text.COUNT_PATTERN) for field in count_fields)
    )
    problem = (
        when(line_fields > header_fields, "too_long")
        .when(line_fields < header_fields, "too_short")
        .when(array_max("fields") == "", "no_values")
        .when(has_invalid_number, "bad_number")
    )
    return archive.lines.select(
        "path",
        "line_no",
        problem.alias("problem"),
        line_fields.alias("line_fields"),
        header_fields.alias("header_fields"),
        "line_text",
    ).filter("problem IS NOT NULL")


def load_report(
    typed_lines: DataFrame, league: LeagueFormat = STANDARD_LEAGUE
) -> DataFrame:
    """Report valid and rejected line counts, home wins and completeness for each file that has data lines."""
    is_valid = col("match_seq").isNotNull()
    return typed_lines.groupBy("path", "season").agg(
        count_if(is_valid).alias("match_rows"),
        count_if(~is_valid).alias("rejected_lines"),
        count_if(is_valid & result_is("H")).alias("home_wins"),
        (count_if(is_valid) == league.matches).alias("complete"),
    )


def summarise_file_shapes(
    archive: SeasonArchive, league: LeagueFormat = STANDARD_LEAGUE
) -> DataFrame:
    """Report each file's row count, header field count and completeness, and flag the widest complete files."""
    row_counts = archive.lines.groupBy("path").agg(
        count("match_seq").alias("match_rows")
    )
    file_shapes = materialize(
        archive.headers.select("path", array_size("header").alias("header_fields"))
        .join(row_counts, "path", "left")
        .fillna(0)
        .select(
            "path",
            csv_text.extract_season_label(col("path")).alias("season"),
            "match_rows",
            "header_fields",
            (col("match_rows") == league.matches).alias("complete"),
        )
    )
    max_fields = file_shapes.filter("complete").agg(F.max("header_fields")).scalar()
    return file_shapes.withColumn(
        "widest", col("complete") & (col("header_fields") == max_fields)
    )
