"""Tests for the physical plan properties needed to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from matchlens.operators import features, history, joins, profiles, seasons
from matchlens.operators.feed import merge_feed
from matchlens.sources.scratch import materialize_as_parquet
from matchlens.sources.tables import load_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan):
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    ]


def test_team_totals_use_one_shuffle_with_partial_aggregation_and_pushdown(
    spark, tiny_dir, plan_of
):
    plan = plan_of(profiles.compute_team_totals(load_table(spark, tiny_dir, "matches")))
    assert extract_shuffle_keys(plan) == ["team"] and "partial_sum" in plan
    assert (
        re.search(r"PushedFilters: .*IsNotNull\(home_shots\)", plan)
        and "line_no" not in plan
    )


def test_training_table_shuffles_season_counts_and_matches_once_each(
    spark, tiny_dir, plan_of
):
    plan = plan_of(features.training_table(load_table(spark, tiny_dir, "matches")))
    assert extract_shuffle_keys(plan) == ["season_id", "season_id"]
    assert "home_shots" not in plan and "Python" not in plan


def test_previous_game_features_add_only_block_size_shuffles_to_game_log(
    spark, tiny_dir, plan_of
):
    matches = load_table(spark, tiny_dir, "matches")
    block_size_shuffle_keys = ["season_id, block", "season_id"]
    expected = (
        extract_shuffle_keys(plan_of(history.game_log(matches)))
        + block_size_shuffle_keys
    )
    assert sorted(
        extract_shuffle_keys(plan_of(features.features_by_previous_game(matches)))
    ) == sorted(expected)


def test_small_feed_merge_uses_broadcast_anti_join(spark, tiny_dir, plan_of):
    plan = plan_of(
        merge_feed(
            load_table(spark, tiny_dir, "matches"),
            load_table(spark, tiny_dir, "result_feed"),
        )
    )
    assert "BroadcastHashJoin LeftAnti" in plan


def test_can_broadcast_accounts_for_value_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1_000)
    assert joins.can_broadcast(
        spark.range(2).selectExpr("array(struct(repeat('x', 400)))")
    )
    assert not joins.can_broadcast(
        spark.range(2).selectExpr("array(struct(repeat('x', 600)))")
    )


def test_materialized_self_joins_do_not_inflate_size_estimate(spark, capsys):
    df = spark.range(10)
    for _ in range(3):
        df = materialize_as_parquet(df.join(df, "id"))
    df.explain("cost")
    assert (
        re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)
        and df.count() == 10
    )


@pytest.mark.parametrize(
    "build",
    [seasons.with_match_weeks, history.game_log, features.features_by_previous_game],
)
def test_skewed_single_team_season_is_spread_across_partitions(
    spark, no_broadcast, build
):
    columns = [
        "1L AS season_id",
        "id * 100 AS line_no",
        "'A' AS home_team",
        "'A' AS away_team",
        "'D' AS result",
    ]
    matches = spark.range(20_000).selectExpr(
        *columns, "0 AS home_goals", "0 AS away_goals"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        partition_ids = (
            build(matches).withColumn("task", spark_partition_id()).toPandas().task
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert partition_ids.value_counts(normalize=True).max() < 0.25
