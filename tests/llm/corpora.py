"""Small synthetic corpora for the tests, built from randomly generated words."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchlens.llm.tables import CORPUS_SCHEMAS
from matchlens.sources.tables import create_small_df
from tests.compare import assert_same_rows

SYLLABLES = "ba ke di lo mu na pe ri so tu va we xi yo zu bra kle dri flo gru".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket categories component count found id_key kept label new node places record row score shard sketch "
    "slot start tags template ticket tokens toxic values window"
).split()


def random_words(seed: object, num_words: int) -> list[str]:
    """Generate random words, deterministically for a given ``seed``."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(seed: object, num_words: int) -> str:
    return " ".join(random_words(seed, num_words))


def make_documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 2,
) -> DataFrame:
    """Create a documents DataFrame from (id, text) pairs, with all other columns null."""
    df = create_small_df(
        spark, [(*row, None, None, None) for row in rows], CORPUS_SCHEMAS["documents"]
    )
    return df.repartition(partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, whitespace-only and very long texts, a duplicate row, and a null id."""
    long_row = (4, random_text("long", 150_000))
    duplicate_row = (5, random_text("twice", 30))
    null_id_row = (None, random_text("stray", 9))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        long_row,
        duplicate_row,
        duplicate_row,
        null_id_row,
    ]


def assert_matches_corpus_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match a DuckDB query over the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            if (file := Path(data_dir, f"{name}.parquet")).exists():
                connection.read_parquet(str(file)).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual_table = actual.toArrow()
    assert (actual_table.schema.names, actual_table.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual_table, expected)
