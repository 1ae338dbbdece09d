"""Tests that the external shuffle matches Fisher-Yates, preserves every row and produces balanced shards."""

import random
import re
import zlib
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from matchlens.llm import queries, sharding
from matchlens.llm.sharding import shuffle_into_shards, with_fisher_yates, write_shards
from matchlens.llm.tables import load_corpus_table
from matchlens.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents


def assert_balanced_contiguous_shards(rows, num_shards):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


def test_traced_positions_match_in_place_fisher_yates(spark):
    rng = random.Random(1)
    all_small_draws = [
        list(draws)
        for size in range(1, 6)
        for draws in product(*(range(n + 1) for n in range(size)))
    ]
    longest_chain_draws = [0, *range(999)]
    large_draws = [rng.randint(0, i) for i in range(20_000)]
    draws_df = create_small_df(
        spark,
        [(draws,) for draws in [*all_small_draws, longest_chain_draws, large_draws]],
        "draws array<int>",
    )
    for draws, positions in with_fisher_yates(draws_df).collect():
        permutation = list(range(len(draws)))
        for i, j in enumerate(draws):
            permutation[i], permutation[j] = permutation[j], permutation[i]
        assert [permutation[position] for position in positions] == sorted(permutation)


def test_order_is_random_and_depends_only_on_seed(spark, monkeypatch, request):
    monkeypatch.setattr(sharding, "BUCKETS_PER_GROUP", 2)

    def get_shuffled_ids(num_partitions, seed):
        docs = make_documents(
            spark, [(doc_id, "same") for doc_id in range(1003)], num_partitions
        )
        rows = shuffle_into_shards(docs, 7, seed, bucket_bytes=50_000).collect()
        assert_balanced_contiguous_shards(rows, 7)
        return [row.record.doc_id for row in sorted(rows)]

    baseline_ids = get_shuffled_ids(1, seed=1)
    reseeded_ids = get_shuffled_ids(1, seed=2)
    request.getfixturevalue("no_broadcast")
    assert baseline_ids == get_shuffled_ids(3, seed=1) != reseeded_ids
    assert sorted(baseline_ids) == list(range(1003)) and sum(
        baseline_ids[:500]
    ) / 500 == pytest.approx(501, abs=40)


def test_plan_shuffles_records_once_without_python_udfs(
    spark, tiny_dir, no_broadcast, capsys
):
    shuffle_into_shards(
        load_corpus_table(spark, tiny_dir, "documents"), 4, bucket_bytes=100_000
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"Exchange\nInput .*record#", plan)) == 1 and not re.search(
        "Python|Arrow", plan
    )


def test_heavily_duplicated_row_does_not_skew_buckets(spark):
    docs = make_documents(
        spark, [(7, "again")] * 1000 + [(doc_id, "once") for doc_id in range(1000)]
    )
    sharded_df = shuffle_into_shards(docs, 3, bucket_bytes=40_000).withColumn(
        "task", spark_partition_id()
    )
    rows = sharded_df.collect()
    assert_balanced_contiguous_shards(rows, 3)
    partition_ids = [row.task for row in rows]
    assert len(rows) == 2000 and max(map(partition_ids.count, set(partition_ids))) < 300


def test_edge_case_rows_round_trip_through_shard_files(odd_docs, tmp_path):
    stored_df = write_shards(
        shuffle_into_shards(odd_docs, 2, bucket_bytes=300_000), str(tmp_path / "shards")
    )
    assert_same_rows(stored_df.select("record.*"), odd_docs)
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == [0, 1, 2, 3]


def test_empty_table_produces_empty_shards(no_docs, tmp_path):
    assert (
        write_shards(
            shuffle_into_shards(no_docs, 4), str(tmp_path / "shards")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="at least one shard"):
        shuffle_into_shards(no_docs, 0)


def test_query_lists_every_document_once(spark, sample_dir):
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in load_corpus_table(spark, sample_dir, "documents").collect()
    }
    rows = queries.shuffled_shards(spark, sample_dir).collect()
    assert_balanced_contiguous_shards(rows, 40)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
