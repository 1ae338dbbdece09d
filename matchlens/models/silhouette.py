"""Per-row silhouette scores using squared Euclidean distance, without pairwise comparisons.

A row's mean squared distance to the members of a cluster equals its squared distance to the cluster mean
plus the cluster's total variance (``scatter``), so only each cluster's size, mean and variance are needed.
The mean score matches MLlib's ``ClusteringEvaluator``, which has no per-row scores or per-group means.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    get,
    greatest,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from matchlens.functions.hashing import hash_salt
from matchlens.functions.scaling import squared_distance
from matchlens.operators.joins import lookup_join
from matchlens.schema import PROFILE_COLUMNS
from matchlens.sources.scratch import materialize

# Mean squared distances below this are treated as floating-point error from averaging identical profiles.
DISTANCE_EPSILON = 1e-24


def _with_group_value(
    df: DataFrame, lookup_df: DataFrame, column: str, group: str | None
) -> DataFrame:
    """Add ``column`` from ``lookup_df``, which has one row per ``group``, or a single row if ``group`` is None."""
    if group is None:
        return df.withColumn(column, lookup_df.scalar())
    return lookup_join(df, materialize(lookup_df), [group], hash_salt("team"))


def with_silhouette_scores(
    clustered: DataFrame, cluster: str = "cluster", group: str | None = None
) -> DataFrame:
    """Add each profile's silhouette ``score``: 0 in a singleton cluster, null if there is only one cluster.

    If ``group`` is given, each group is scored as a separate clustering. ``clustered`` is read twice.
    """
    group_cols = [group] if group else []
    stats_struct = struct(
        col(cluster).alias("cluster"),
        count("*").alias("size"),
        array(*map(avg, PROFILE_COLUMNS)).alias("mean"),
        sum(map(var_pop, PROFILE_COLUMNS)).alias("scatter"),
    )
    cluster_stats = clustered.groupBy(*group_cols, cluster).agg(
        stats_struct.alias("shape")
    )
    stats_by_group = cluster_stats.groupBy(*group_cols).agg(
        collect_list("shape").alias("shapes")
    )

    def mean_distance(stats: Column) -> Column:
        return squared_distance(PROFILE_COLUMNS, stats["mean"]) + stats["scatter"]

    own_cluster = col("own")
    a = col("a")
    b = col("b")
    other_clusters = F.filter("shapes", lambda stats: stats["cluster"] != col(cluster))
    score = (
        when(b.isNull(), None)
        .when(a.isNull() | (greatest(a, b) < DISTANCE_EPSILON), 0.0)
        .otherwise((b - a) / greatest(a, b))
    )
    return (
        _with_group_value(clustered, stats_by_group, "shapes", group)
        .withColumn(
            "own",
            get(F.filter("shapes", lambda stats: stats["cluster"] == col(cluster)), 0),
        )
        .withColumns(
            {
                "a": try_divide(
                    mean_distance(own_cluster) * own_cluster["size"],
                    own_cluster["size"] - 1,
                ),
                "b": array_min(transform(other_clusters, mean_distance)),
            }
        )
        .select(*clustered.columns, score.alias("score"))
    )


def mean_silhouette(clustered: DataFrame, group: str | None = None) -> DataFrame:
    """Return the mean score as ``silhouette``, in a single row or one row per ``group``."""
    scored = with_silhouette_scores(clustered, group=group)
    return scored.groupBy(*([group] if group else [])).agg(
        avg("score").alias("silhouette")
    )


def with_mean_silhouette(clustered: DataFrame, group: str | None = None) -> DataFrame:
    """Add the overall or per-``group`` ``mean_silhouette`` to every row."""
    return _with_group_value(
        clustered, mean_silhouette(clustered, group), "silhouette", group
    )
