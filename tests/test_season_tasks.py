"""Tests that the number of seasons per partition stays bounded regardless of the total season count."""

import pytest
from pyspark.sql.functions import spark_partition_id

from matchlens.operators import features, seasons, standings, validation
from matchlens.sources.scratch import materialize

SEASON_COUNT = 120


@pytest.fixture(scope="module")
def matches(spark):
    """Return complete double round-robin seasons of twenty teams."""
    fixtures = spark.range(SEASON_COUNT * 400).where("id % 20 != id DIV 20 % 20")
    key_exprs = ["id DIV 400 AS season_id", "id % 400 AS line_no"]
    team_exprs = [
        "'T' || (id % 20) AS home_team",
        "'T' || (id DIV 20 % 20) AS away_team",
    ]
    score_exprs = [
        "int(id % 3) AS home_goals",
        "0 AS away_goals",
        "if(id % 3 = 0, 'D', 'H') AS result",
    ]
    return materialize(fixtures.selectExpr(*key_exprs, *team_exprs, *score_exprs))


def features_of_judged_seasons(matches):
    return features.features_by_week(
        matches, status=materialize(validation.validate_seasons(matches))
    )


@pytest.mark.parametrize(
    "build",
    [
        standings.standings_by_game,
        features.leak_free_features,
        features.training_table,
        features_of_judged_seasons,
    ],
)
def test_partitions_are_sized_by_match_count(spark, matches, monkeypatch, build):
    monkeypatch.setattr(seasons, "TASK_MATCHES", 3 * 380)
    season_partitions = (
        build(matches)
        .select("season_id", spark_partition_id().alias("task"))
        .distinct()
        .toPandas()
    )
    assert sorted(season_partitions.season_id) == list(range(SEASON_COUNT))
    assert season_partitions.task.value_counts().max() <= 12
