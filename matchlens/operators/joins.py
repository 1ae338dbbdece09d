"""Union helpers and skew-resistant joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from matchlens.sources.scratch import materialize

# The hash table built from a broadcast takes several times the estimated size of the data.
BROADCAST_BYTES = 32 * 1024 * 1024
WORD_BYTES = 8
# Hot-key splits are sized so that this many fill an average shuffle partition, subject to MIN_ROWS_PER_SPLIT.
SPLITS_PER_PARTITION = 8
MIN_ROWS_PER_SPLIT = 64


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = lit(WORD_BYTES).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(word_bytes + octet_length(value), word_bytes)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            word_bytes,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
        return coalesce(array_bytes, word_bytes)
    return word_bytes


def can_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size and return whether it is small enough to broadcast."""
    size_bytes = df.agg(F.sum(_estimate_value_bytes(struct("*"), df.schema))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size allows; otherwise leave it for a shuffle join."""
    return broadcast(df) if can_broadcast(df) else df


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the skewed join keys, each with the number of splits it needs in ``key_pieces``.

    Regardless of row count, at most ``SPLITS_PER_PARTITION`` keys per shuffle partition can be hot, so the result
    is safe to broadcast. Only the key columns are read, and only their partial counts are shuffled.
    """
    target_splits = SPLITS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = df.groupBy(*on).agg(count("*").alias("key_rows"))
    rows_per_split = greatest(
        key_counts.agg(F.sum("key_rows")).scalar() / target_splits,
        lit(MIN_ROWS_PER_SPLIT),
    )
    key_splits = key_counts.select(
        *on, ceil(col("key_rows") / rows_per_split).alias("key_pieces")
    )
    # The limit is never reached; it only gives the planner an upper bound on the result size.
    return materialize(key_splits.filter(col("key_pieces") > 1).limit(target_splits))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt: Column,
    hot_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Perform a shuffle join, using ``salt`` to spread the hot-key rows of ``df`` across partitions.

    Rows of ``lookup_df`` with a hot key are replicated once per split; other rows are not replicated. ``how`` must
    be a join type that drops unmatched rows of ``lookup_df``. ``hot_keys``, from ``find_hot_keys``, affects only
    the data distribution, never the result.
    """
    num_splits = coalesce("key_pieces", lit(1))
    left, right = (
        side.join(broadcast(hot_keys), list(on), "left") for side in (df, lookup_df)
    )
    salted = left.withColumn("key_piece", pmod(xxhash64(salt), num_splits)).drop(
        "key_pieces"
    )
    replicated = right.withColumn(
        "key_piece", explode(sequence(lit(0), num_splits - 1))
    ).drop("key_pieces")
    return salted.join(replicated, [*on, "key_piece"], how).drop("key_piece")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt: Column,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per key, handling key skew.

    Broadcasts ``lookup_df`` if its estimated size allows. Otherwise finds the hot keys of ``df`` and falls back to
    ``salted_join``.
    """
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, salt, find_hot_keys(df, on), how)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
