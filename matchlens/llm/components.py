"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps grows logarithmically with the size of the largest component, and no step increases the edge
count. Adjacency lists are never collected: each node's minimum neighbour is computed by partial aggregation and
joined back with a salted join, so a high-degree node is spread over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from matchlens.operators.joins import lookup_join
from matchlens.sources.scratch import materialize, materialize_as_parquet


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Orient each edge from its ``high`` to its ``low`` node, then drop self-loops and duplicates."""
    oriented_df = edges_df.select(
        greatest(*edges_df.columns).alias("high"), least(*edges_df.columns).alias("low")
    )
    return materialize_as_parquet(
        oriented_df.filter(col("high") != col("low")).distinct()
    )


def _get_min_neighbours(edges_df: DataFrame, key_col: str) -> DataFrame:
    return materialize(
        edges_df.groupBy(col("high").alias(key_col)).agg(F.min("low").alias("smallest"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = lookup_join(
        edges_df, _get_min_neighbours(edges_df, "low"), ["low"], col("high")
    )
    return _canonicalize_edges(
        joined_df.select("high", coalesce("smallest", "low").alias("low"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(
        edges_df, _get_min_neighbours(edges_df, "high"), ["high"], col("low"), "inner"
    )
    source_node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return _canonicalize_edges(joined_df.select(source_node.alias("moved"), "smallest"))


def _count_unconverged_nodes(edges_df: DataFrame) -> tuple[int, int]:
    """Count the nodes with multiple smaller neighbours, and those with both a smaller and a larger neighbour."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("is_high").alias("smaller"), F.sum(1 - col("is_high")).alias("larger")
    )
    return degrees_df.agg(
        count_if(col("smaller") > 1), count_if(least("smaller", "larger") > 0)
    ).first()


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node id. Component roots are omitted.

    ``raw_edges_df`` has two node id columns. Direction, duplicates, self-loops and edges with a null end are ignored.
    """
    edges_df = _canonicalize_edges(raw_edges_df)
    while True:
        num_multi_parent, num_intermediate = _count_unconverged_nodes(edges_df)
        if not num_multi_parent and not num_intermediate:
            return edges_df.toDF("node", "component")
        if num_intermediate:
            edges_df = _large_star(edges_df)
        if num_multi_parent:
            edges_df = _small_star(edges_df)
