"""Tests that salted joins return the same rows as plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from matchlens.operators.joins import find_hot_keys, lookup_join, salted_join
from matchlens.sources.tables import create_small_df
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: key 7 has two thirds of the rows; the rest are rare, null or not in the lookup table."""
    return spark.range(6_000).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN 7 WHEN id > 30 THEN id % 500 END AS key"
    )


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(-5, 400).selectExpr(
        "CAST(nullif(id, -5) AS int) AS key", "id * 2 AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_without_broadcast_matches_plain_join(
    rows, table, no_broadcast, how
):
    actual = lookup_join(rows, table, ["key"], col("id"), how)
    expected = rows.join(table, "key", how)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected)


def test_find_hot_keys_returns_only_frequent_keys(rows):
    assert [row.key for row in find_hot_keys(rows, ["key"]).collect()] == [7]
    assert find_hot_keys(rows.where("id < 0"), ["key"]).collect() == []


def test_incorrect_hot_keys_do_not_change_join_result(spark, rows, table):
    incorrect_hot_keys = create_small_df(
        spark, [(3, 5), (9_999, 2)], "key bigint, key_pieces bigint"
    )
    assert_same_rows(
        salted_join(rows, table, ["key"], col("id"), incorrect_hot_keys),
        rows.join(table, "key"),
    )


def test_hot_key_is_spread_across_partitions(spark, rows, table, no_broadcast):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        partition_ids = (
            lookup_join(rows, table, ["key"], col("id"))
            .withColumn("task", spark_partition_id())
            .toPandas()
            .task
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert partition_ids.value_counts(normalize=True).max() < 0.25
