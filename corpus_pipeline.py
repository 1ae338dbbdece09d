"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of the corpus tables. Every stage except the last preserves its input columns. All stages accept an empty
DataFrame. Documents with null or empty text are kept and packed as a single end-of-document token.

    spark-submit corpus_pipeline.py CORPUS_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from matchlens.llm.decontamination import drop_leaks
from matchlens.llm.near_duplicates import drop_near_duplicates
from matchlens.llm.packing import pack_sequences, build_piece_manifest
from matchlens.llm.pii import pseudonymise
from matchlens.llm.queries import get_pseudonym_key, get_tokenizer_path
from matchlens.llm.tables import load_corpus_table
from matchlens.llm.toxicity import ToxicityChain, drop_toxic
from matchlens.session import build_session
from matchlens.sources.scratch import new_scratch_path
from matchlens.sources.store import StoredTable


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the corpus's labelled documents."""
    training_dfs = [
        load_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    ]
    return drop_toxic(docs, ToxicityChain.fit(*training_dfs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents linked by 80% similarity of five-word shingles, keeping the smallest id per group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return drop_leaks(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``. No rows are dropped."""
    return pseudonymise(docs, get_pseudonym_key(spark)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences. Returns one row per piece, with its position and token ids."""
    return build_piece_manifest(
        pack_sequences(docs, get_tokenizer_path()), with_ids=True
    )


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output to Parquet and reading it back for the next.

    Outputs are published under ``output_dir`` by stage name. Without it, they are kept until the application ends.
    """
    base_dir = output_dir or new_scratch_path(spark, "pipeline")
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = StoredTable(spark, f"{base_dir}/{name}").replace(
            stage(spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "corpus_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output_dir", help="folder under which each stage's result is published"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus_dir, arguments.output_dir)
