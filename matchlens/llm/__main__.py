"""``python -m matchlens.llm QUERY CORPUS_DIR OUTPUT_DIR`` runs a corpus query and publishes its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from matchlens.llm import queries
from matchlens.session import build_session
from matchlens.sources.store import publish

COMMANDS = [
    queries.benchmark_leaks,
    queries.licence_scan,
    queries.shuffled_shards,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.nearest_embeddings,
    queries.quality_scores,
    queries.pseudonymised_documents,
    queries.document_languages,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query in the active Spark session, creating one if needed."""
    parser = argparse.ArgumentParser(
        prog="matchlens.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__,
            help=inspect.getdoc(query).replace("%", "%%").replace("``", ""),
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "corpus_dir",
            help="folder with documents.parquet and the other corpus tables",
        )
        subparser.add_argument("output_dir", help="folder to publish the result under")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    publish(
        spark,
        args.output_dir,
        **{args.query.__name__: args.query(spark, args.corpus_dir)}
    )


if __name__ == "__main__":
    main()
