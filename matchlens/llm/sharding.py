"""Shuffle a corpus into equally sized shards using a two-pass external shuffle in Spark SQL.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation of all records, which is split
into shards. Each record is sent over the network once.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    arrays_zip,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from matchlens.operators.joins import can_broadcast
from matchlens.sources.hadoop import escape_glob
from matchlens.sources.scratch import materialize

RECORD_OVERHEAD_BYTES = 16
BUCKET_BYTES = 16 * 1024 * 1024
# Memory overhead per record in a bucket, excluding its text.
RECORD_MEMORY_BYTES = 256
BUCKETS_PER_GROUP = 4096


def record_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of a record's text (0 if null) plus a fixed overhead."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + RECORD_OVERHEAD_BYTES


def with_fisher_yates(df: DataFrame) -> DataFrame:
    """Add ``places``: each element's final position after swapping positions i and ``draws[i]`` <= i for i = 0, 1, ...

    SQL arrays are immutable, so the swaps are traced instead, in O(n log n) steps. Swap i consists of two visits:
    visit 2i to position i, and visit 2i + 1 to position ``draws[i]``, where it writes element i. An element stays at
    its position until the next visit there, and is then written by the other visit of that swap. Pointer doubling
    follows these links to the last visit that writes each element.
    """
    num_elements = size("draws")

    def visit_position(visit: Column) -> Column:
        swap_index = shiftright(visit, 1)
        return when(visit % 2 == 0, swap_index).otherwise(get("draws", swap_index))

    def link_visit(current: Column, index: Column) -> Column:
        next_visit = get("visits", index + 1)
        successor = when(
            next_visit["place"] == current["place"], next_visit["visit"].bitwiseXOR(1)
        )
        return struct(
            current["visit"].alias("visit"),
            successor.otherwise(current["visit"]).alias("onward"),
        )

    visit_ids = sequence(lit(0), 2 * num_elements - 1)
    visits = sort_array(
        transform(
            visit_ids,
            lambda n: struct(visit_position(n).alias("place"), n.alias("visit")),
        )
    )
    successors = sort_array(transform("visits", link_visit))["onward"]
    doubling_steps = sequence(lit(0), F.ceil(log2(num_elements)).cast("int"))
    final_visits = aggregate(
        doubling_steps,
        successors,
        lambda acc, _: transform(acc, lambda visit: get(acc, visit)),
    )
    positions = transform(
        "draws", lambda _, index: visit_position(get("rests", 2 * index + 1))
    )
    # The explode stops Spark from inlining this single-use expression into the lambda and recomputing it per element.
    traced_df = df.withColumn("visits", visits).withColumn(
        "rests", explode(array(final_visits))
    )
    return traced_df.withColumn("places", positions).drop("visits", "rests")


def _compute_bucket_offsets(bucket_counts: DataFrame) -> DataFrame:
    """Compute each bucket's start offset. Only one total per bucket group passes through the unpartitioned window."""
    grouped = bucket_counts.withColumn(
        "group", floor(col("bucket") / BUCKETS_PER_GROUP)
    )
    totals = grouped.groupBy("group").agg(F.sum("count").alias("total"))
    group_offsets = totals.select(
        "group",
        (F.sum("total").over(Window.orderBy("group")) - col("total")).alias("before"),
    )
    local_offset = F.sum("count").over(
        Window.partitionBy("group").orderBy("bucket")
    ) - col("count")
    return grouped.join(group_offsets, "group").select(
        "bucket", (col("before") + local_offset).alias("start")
    )


def _assign_buckets(
    docs: DataFrame, key: Sequence[str], buckets: int, num_rows: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the records with their hash (``ticket``) and ``bucket``, and the row ``count`` per bucket."""

    def bucket_by_hash(hashed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        bucketed_df = hashed_df.withColumn(
            "bucket", pmod("ticket", lit(buckets)).cast("int")
        )
        return bucketed_df, materialize(bucketed_df.groupBy("bucket").count())

    hashed_df = docs.select(
        xxhash64(lit(seed), *key).alias("ticket"), struct("*").alias("record")
    )
    bucketed_df, bucket_counts = bucket_by_hash(hashed_df)
    if bucket_counts.filter(col("count") > 4 * num_rows / buckets + 32).count() == 0:
        return bucketed_df, bucket_counts
    # Only a heavily skewed key can overfill a bucket. Salt the hash per row, and materialize the result
    # so that task retries see the same values.
    return bucket_by_hash(
        materialize(
            hashed_df.withColumn(
                "ticket", xxhash64("ticket", monotonically_increasing_id())
            )
        )
    )


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 1,
    key: Sequence[str] = ("doc_id",),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle ``docs``, returning each row as a ``record`` struct with its ``shard`` and zero-based ``slot`` in it.

    Shard row counts differ by at most one. The order depends on ``seed``, the ``key`` columns and the number of
    buckets, not on the input partitioning. Rows with duplicate or null keys are all kept, but their relative order is
    nondeterministic. Duplicate, null and long texts are distributed like any others. Each task holds several copies
    of one bucket of about ``bucket_bytes``; increase it to run fewer tasks if executor memory allows.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard; got {num_shards}")
    num_rows, total_bytes = docs.agg(
        count("*"), F.sum(record_size() + RECORD_MEMORY_BYTES)
    ).first()
    num_buckets = ceil((total_bytes or 1) / bucket_bytes)
    bucketed_df, bucket_counts = _assign_buckets(docs, key, num_buckets, num_rows, seed)

    def compare_hashes(left: Column, right: Column) -> Column:
        return (left["ticket"] > right["ticket"]).cast("int") - (
            left["ticket"] < right["ticket"]
        ).cast("int")

    def draw_swap_target(_: Column, index: Column) -> Column:
        return pmod(xxhash64(lit(seed), "bucket", index), index + 1).cast("int")

    entries = array_sort(collect_list(struct("ticket", "record")), compare_hashes)
    grouped_df = (
        bucketed_df.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(entries["record"].alias("record"))
    )
    offsets = materialize(_compute_bucket_offsets(bucket_counts))
    offsets = (
        broadcast(offsets)
        if can_broadcast(offsets)
        else offsets.repartitionById(num_buckets, "bucket")
    )
    joined_df = grouped_df.join(offsets, "bucket")
    shuffled_df = with_fisher_yates(
        joined_df.withColumn("draws", transform("record", draw_swap_target))
    )
    exploded_df = shuffled_df.select("start", inline(arrays_zip("places", "record")))

    position = col("start") + col("places")
    shard = call_function("div", position * num_shards, lit(max(num_rows, 1)))
    shard_start = call_function(
        "div", shard * num_rows + num_shards - 1, lit(num_shards)
    )
    return exploded_df.select(
        shard.cast("int").alias("shard"),
        (position - shard_start).alias("slot"),
        "record",
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one Parquet partition ``shard=N`` per shard to the new directory ``output_dir`` and read the rows back.

    Within a shard, rows are ordered by slot across files in ascending part number.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        escape_glob(output_dir)
    )
