"""Write season CSV files that share a common header, and read them with Spark's CSV reader."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    lit,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
)

from matchlens.functions.csv_text import CSV_SUFFIX, format_csv_field
from matchlens.operators.ordering import line_block_id, add_file_row_number
from matchlens.schema import (
    COUNT_COLUMNS,
    CSV_COLUMNS,
    MATCH_COLUMNS,
    MATCH_KEY,
    MATCH_SCHEMA,
)
from matchlens.sources.folders import write_files
from matchlens.sources.hadoop import escape_glob
from matchlens.sources.tables import TABLE_SCHEMAS, create_small_df

CSV_OPTIONS = {"header": True, "escape": '"', "pathGlobFilter": f"*{CSV_SUFFIX}"}
NO_FILES_ERROR_CLASS = "UNABLE_TO_INFER_SCHEMA"


def export_seasons(matches: DataFrame, output_dir: str) -> None:
    """Write each season to ``<output_dir>/<season_id>.csv`` in line order, overwriting any existing file.

    Blocks of lines are formatted and sorted in parallel, so the single task that writes each file only
    has to concatenate them.
    """
    fields = [
        (
            col(name).cast("string")
            if name in COUNT_COLUMNS
            else format_csv_field(col(name))
        )
        for name in MATCH_COLUMNS
    ]
    line = struct(
        "line_no", concat(array_join(array(*fields), ",", ""), lit("\n")).alias("text")
    )
    blocks_df = (
        matches.withColumn("block", line_block_id())
        .repartition("season_id", "block")
        .groupBy("season_id", "block")
        .agg(array_join(sort_array(collect_list(line))["text"], "").alias("content"))
    )
    sorted_blocks_df = blocks_df.repartition("season_id").sortWithinPartitions(
        "season_id", "block"
    )
    path = concat(col("season_id").cast("string"), lit(CSV_SUFFIX))
    write_files(
        sorted_blocks_df.withColumn("path", path),
        output_dir,
        preamble=",".join(CSV_COLUMNS) + "\n",
    )


def export_matches(matches: DataFrame, output_dir: str) -> None:
    """Write matches and their key to the new directory ``output_dir``, one file per task and without a shuffle.

    Line breaks in values are replaced with spaces to keep the files splittable.
    """
    value_cols = [
        (
            col(name) if name in COUNT_COLUMNS else regexp_replace(name, r"[\r\n]", " ")
        ).alias(header)
        for header, name in CSV_COLUMNS.items()
    ]
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    matches.select(*MATCH_KEY, *value_cols).write.csv(
        output_dir, header=True, escape='"', **whitespace_options
    )


def read_exported_seasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the output of ``export_seasons``, adding ``match_seq``, each row's zero-based position in its file."""
    raw_df = spark.read.csv(escape_glob(input_dir), MATCH_SCHEMA, **CSV_OPTIONS)
    season_id = substring_index("_metadata.file_name", CSV_SUFFIX, 1).cast("bigint")
    return add_file_row_number(
        raw_df, season_id, "match_seq", *MATCH_COLUMNS
    ).withColumnRenamed("file", "season_id")


def read_with_inferred_types(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read CSV files or directories with schema inference, renaming headers to the standard match column names.

    A file whose header differs from the first raises an error instead of silently misaligning columns. Match key
    columns, if present, are always cast to ``bigint``.
    """
    try:
        df = spark.read.csv(
            list(map(escape_glob, paths)),
            inferSchema=True,
            enforceSchema=False,
            **CSV_OPTIONS,
        )
    except AnalysisException as error:
        if error.getCondition() != NO_FILES_ERROR_CLASS:
            raise
        return create_small_df(spark, [], TABLE_SCHEMAS["matches"])
    key_casts = {
        name: col(name).cast("bigint") for name in MATCH_KEY if name in df.columns
    }
    return df.withColumnsRenamed(CSV_COLUMNS).withColumns(key_casts)
