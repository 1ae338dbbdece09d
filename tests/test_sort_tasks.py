"""Tests that each task sorts a bounded number of rows, regardless of how many are joined or ranked."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id
from matchlens.operators import tasks
from matchlens.operators.ordering import add_row_number


def collect_with_partition_ids(df):
    return df.withColumn("task", spark_partition_id()).toPandas()


@pytest.mark.parametrize("group", [[], ["third"]])
def test_add_row_number_bounds_partition_size_when_row_count_is_known(
    spark, no_broadcast, monkeypatch, group
):
    monkeypatch.setattr(tasks, "SORT_ROWS", 200)
    df = spark.range(6_000).selectExpr("id", "id % 3 AS third")
    ranked = collect_with_partition_ids(
        add_row_number(df, group, ["id"], "position", 6_000)
    ).sort_values("id")
    assert ranked.position.tolist() == [
        index // 3 if group else index for index in range(6_000)
    ]
    assert ranked.task.value_counts().max() <= 400
