"""Predefined corpus queries. Each applies one operator, with its production settings, to a directory of tables."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    size,
)

from matchlens.llm.decontamination import find_leaks
from matchlens.llm.language import LanguageModel
from matchlens.llm.licences import LicenceIndex
from matchlens.llm.minhash import SimilaritySettings
from matchlens.llm.near_duplicates import near_duplicates
from matchlens.llm.packing import pack_sequences, build_piece_manifest
from matchlens.llm.pii import build_pseudonym_report
from matchlens.llm.quality import QualityModel, build_document_views
from matchlens.llm.sharding import record_size, shuffle_into_shards, write_shards
from matchlens.llm.tables import load_corpus_table
from matchlens.llm.top_k import quantise, top_k
from matchlens.llm.toxicity import ToxicityChain, score_toxicity
from matchlens.sources.scratch import materialize, new_scratch_path

NUM_SHARDS = 40
NEAR_DUPLICATE_SIMILARITY = SimilaritySettings(percent=85)
NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50
TOKENIZER_FILE = "word_bpe_49k.json"
PSEUDONYM_KEY_CONF = "spark.matchlens.pseudonyms.secret"
# This key is public, so anyone can reverse its pseudonyms. Use it only for demo runs on non-sensitive data.
DEMO_PSEUDONYM_KEY = "matchlens trial key"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key from the Spark config, or warn and fall back to the public demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    warnings.warn(
        f"{PSEUDONYM_KEY_CONF} is not set, so pseudonyms are made with the public trial key",
        stacklevel=2,
    )
    return DEMO_PSEUDONYM_KEY


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the production tokenizer in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return find_leaks(
        load_corpus_table(spark, data_dir, "documents"),
        load_corpus_table(spark, data_dir, "benchmark"),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's positions of common licence names, all matched labels, and the best match score."""

    def format_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_col}.label")), ",")

    docs = load_corpus_table(spark, data_dir, "documents")
    scanned_df = (
        LicenceIndex.build(docs)
        .scan(docs)
        .withColumn("named", F.filter("matches", lambda match: match["base"]))
    )
    return scanned_df.select(
        "doc_id",
        "n_words",
        size("named").cast("bigint").alias("n_base"),
        array_min("named.first_word").alias("first_word"),
        array_max("named.first_word").alias("last_word"),
        format_labels("named").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents, write them to 40 shards of equal row count, and return a manifest of the written rows."""
    sharded_df = shuffle_into_shards(
        load_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    )
    return write_shards(sharded_df, new_scratch_path(spark, "shards")).select(
        "record.doc_id",
        record_size("record.text").alias("size"),
        crc32(coalesce("record.text", lit("")).cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 85% Jaccard similarity of five-word shingles."""
    return near_duplicates(
        load_corpus_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's overall and per-category toxicity with a classifier chain fit on the labelled documents."""
    docs = load_corpus_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, ToxicityChain.fit(docs, load_corpus_table(spark, data_dir, "labels"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return a manifest of piece locations."""
    return build_piece_manifest(
        pack_sequences(
            load_corpus_table(spark, data_dir, "documents"), get_tokenizer_path()
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the five others with the highest inner product after quantising to 1/256."""
    vectors = materialize(quantise(load_corpus_table(spark, data_dir, "embeddings")))
    return top_k(
        vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's content, page and combined quality scores, and whether to keep it."""
    views = build_document_views(load_corpus_table(spark, data_dir, "documents"))
    return QualityModel.fit(views, load_corpus_table(spark, data_dir, "labels")).score(
        views
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymised, along with the spans of the replacements."""
    return build_pseudonym_report(
        load_corpus_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training for evaluation."""
    docs = load_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    predictions_df = LanguageModel.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
