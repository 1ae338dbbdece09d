"""Partition sizing based on row counts.

Spark coalesces small shuffle partitions but never creates more than the session's configured number, so without
explicit sizing the sort memory per task would grow with the table.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Approximate maximum number of narrow rows to sort in one task.
SORT_ROWS = 500_000


def compute_partition_count(
    spark: SparkSession, most_rows: int, task_rows: int | None = None
) -> int | None:
    """Return the partition count for up to ``most_rows`` rows, at about ``task_rows`` (default ``SORT_ROWS``) each.

    The count is rounded up to a multiple of the cluster's core count. Returns None if the rows fit in one task,
    in which case any partitioning will do.
    """
    task_rows = task_rows or SORT_ROWS
    cores = spark.sparkContext.defaultParallelism
    return (
        cores * math.ceil(most_rows / (cores * task_rows))
        if most_rows > task_rows
        else None
    )


def repartition_by_key(
    df: DataFrame, key: Sequence[str], most_rows: int, task_rows: int | None = None
) -> DataFrame:
    """Hash-partition up to ``most_rows`` rows by ``key`` into ``compute_partition_count`` partitions.

    Returns ``df`` unchanged if the rows fit in one task. Co-partitioned DataFrames join without another shuffle.
    """
    num_partitions = compute_partition_count(df.sparkSession, most_rows, task_rows)
    return df.repartition(num_partitions, *key) if num_partitions else df
