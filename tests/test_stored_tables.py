"""Tests that published tables are updated atomically and the jobs that maintain them are idempotent."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col
from matchlens.operators.features import training_table
from matchlens.plans.training import design_matrix
from matchlens.sources import buckets, store
from matchlens.sources.buckets import SeasonBuckets
from matchlens.sources.scratch import new_scratch_path
from matchlens.sources.store import MergeOnReadTable, StoredTable, read_published
from matchlens.sources.tables import load_table
from matchlens.streaming.feed import sum_by_key
from tests.compare import assert_same_rows


@pytest.fixture
def matches(spark, awkward_dir):
    return load_table(spark, awkward_dir, "matches")


@pytest.fixture
def feed(spark, awkward_dir):
    return load_table(spark, awkward_dir, "result_feed")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "a [table]"))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            spark.range(100).filter(
                assert_true(col("id") < 99, "stopped midway").isNull()
            )
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    table.replace(spark.range(1))
    assert_same_rows(table.read(), [(0,)])


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        read_published(spark, str(tmp_path), "matches")


def test_merge_on_read_updates_are_idempotent_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    table = MergeOnReadTable(
        StoredTable(spark, str(tmp_path), "id bigint, amount bigint"),
        sum_by_key(["id"]),
    )
    for version in (1, 2, 2, 3, 3):
        table.update(
            spark.range(1).withColumn("amount", col("id") + 10**version), version
        )
    assert table.stored.additions() == 1
    assert [table.read(before).first().amount for before in (2, 3, None)] == [
        10,
        110,
        1110,
    ]


def test_compaction_skips_unchanged_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_AFTER", 1)
    table = MergeOnReadTable(
        StoredTable(spark, str(tmp_path), "id bigint, amount bigint"),
        sum_by_key(["id"]),
    )
    table.start_from(spark.range(3).withColumn("amount", col("id")))
    table.update(spark.range(2, 3).withColumn("amount", col("id")), 1)
    assert_same_rows(table.stored.read(), [(2, 2)])
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 4)])


def test_bucket_overwritten_with_no_rows_stays_empty(spark, tmp_path):
    df = spark.range(20).toDF("season_id")
    versioned_table = StoredTable(spark, str(tmp_path))
    table = SeasonBuckets.open(versioned_table, lambda: df, count=2)
    table.replace([0], df.limit(0))
    assert_same_rows(
        versioned_table.read(), df.filter("pmod(xxhash64(season_id), 2) = 1")
    )
    table.replace([1], df.limit(0))
    assert (
        versioned_table.read().columns,
        versioned_table.read().count(),
        versioned_table.read(before=1).count(),
    ) == (["season_id"], 0, 20)


@pytest.mark.parametrize(
    "versions", [(1, 2, 2, 3), (None, None, None)], ids=["stream", "refresh"]
)
def test_compaction_bounds_versions_read_for_unchanged_bucket(
    spark, tmp_path, monkeypatch, versions
):
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    df = spark.range(20).toDF("season_id")
    versioned_table = StoredTable(spark, str(tmp_path))
    updated_df, unchanged_df = (
        df.filter(f"pmod(xxhash64(season_id), 2) = {bucket}") for bucket in (0, 1)
    )
    table = SeasonBuckets.open(versioned_table, lambda: unchanged_df, count=2)
    for version in versions[:-1]:
        assert_same_rows(table.replace([0], updated_df, version), updated_df)
    table.replace([0], updated_df.limit(0), versions[-1])
    assert versioned_table.additions() == 1
    for before, expected in ((1, unchanged_df), (2, df), (3, df), (None, unchanged_df)):
        assert_same_rows(versioned_table.read(before), expected)


def test_scratch_path_is_under_checkpoint_dir(spark):
    scratch_path = new_scratch_path(spark, "test")
    assert scratch_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "test")
