"""Helpers for loading Parquet tables from a data directory and building small DataFrames from model parameters."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchlens.schema import FEED_SCHEMA, MATCH_SCHEMA

# The columns that the library uses. Declaring them explicitly avoids a schema inference job.
TABLE_SCHEMAS = {
    "matches": f"season_id bigint, line_no bigint, {MATCH_SCHEMA}",
    "seasons": "season_id bigint, league string, start_year int",
    "season_files": "path string, modified_at timestamp, content string",
    "result_feed": FEED_SCHEMA,
    "upcoming_matches": "fixture_id bigint, season_id bigint, home_team string, away_team string",
}


def load_table(
    spark: SparkSession, data_dir: str, name: str, all_columns: bool = False
) -> DataFrame:
    """Load ``<data_dir>/<name>.parquet``, reading only the declared columns unless ``all_columns`` is set."""
    reader = spark.read if all_columns else spark.read.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def load_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match key and pre-match decimal odds for each match. Missing odds are null."""
    schema = "season_id bigint, line_no bigint, odds_home double, odds_draw double, odds_away double"
    return spark.read.schema(schema).parquet(f"{data_dir}/matches.parquet")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame via Arrow, which embeds ``rows`` in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
