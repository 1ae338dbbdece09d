"""Load a corpus's Parquet tables and draw bounded samples of its labelled documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def sample_labels(
    labels: DataFrame, docs: DataFrame, columns: list[str], limit: int, seed: int
) -> DataFrame:
    """Sample labels for at most ``limit`` documents by seeded hash, so the result is independent of partitioning.

    Null labels and labels with no matching document are dropped. Conflicting labels for an id resolve to the maximum.
    """
    non_null = labels.select("doc_id", *columns).dropna()
    deduplicated = non_null.groupBy("doc_id").agg(
        *[F.max(col(name).cast("int")).alias(name) for name in columns]
    )
    matched = deduplicated.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    return matched.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(limit)
