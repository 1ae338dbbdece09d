"""Distributed row numbering for groups that may be too large for one task.

Each group is split into ordered blocks. Rows are numbered within their block, then offset by the total size
of the preceding blocks. Only the block sizes, one row per block, are gathered in one place.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from matchlens.operators.joins import lookup_join
from matchlens.operators.tasks import compute_partition_count
from matchlens.sources.scratch import materialize
from matchlens.sources.tables import create_small_df

# Line numbers are unique within a season, so a block holds at most 2 ** 14 of its matches.
LINE_BLOCK_BITS = 14

SortOrder = Sequence[Column | str]


def line_block_id() -> Column:
    """Return the id of a match's block within its season. A normal-sized season fits in one block."""
    return shiftright("line_no", LINE_BLOCK_BITS)


def is_beyond_first_block() -> Column:
    """Test whether ``line_block_id`` is nonzero, as a range predicate that lets Parquet skip row groups."""
    return ~col("line_no").between(0, 2**LINE_BLOCK_BITS - 1)


def _add_row_number_from_offsets(
    df: DataFrame,
    offsets: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str,
) -> DataFrame:
    block_row_number = row_number().over(
        Window.partitionBy(*group_cols, "block").orderBy(*order_by)
    )
    return (
        df.withColumn(output_col, block_row_number - 1)
        .join(offsets.filter("rows_before > 0"), [*group_cols, "block"], "left")
        .withColumn(output_col, col(output_col) + coalesce("rows_before", lit(0)))
        .drop("block", "rows_before")
    )


def _compute_block_offsets(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_sizes = df.groupBy(*group_cols, "block").count()
    return block_sizes.select(
        *group_cols, "block", F.sum("count").over(preceding_window).alias("rows_before")
    )


def add_row_number_by_block(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Replace ``block`` with ``output_col``, the zero-based row number per group, ordered by block and ``order_by``.

    If given, ``counted`` is a cheaper DataFrame to compute the block sizes from. It must have the same number of
    rows as ``df`` in each group and block.
    """
    return _add_row_number_from_offsets(
        df,
        _compute_block_offsets(df if counted is None else counted, group_cols),
        group_cols,
        order_by,
        output_col,
    )


def add_season_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, the zero-based row number within each season, ordered by ``line_no``."""
    return add_row_number_by_block(
        df.withColumn("block", line_block_id()), ["season_id"], ["line_no"], output_col
    )


def add_file_row_number(
    scan_df: DataFrame, file_col: Column, output_col: str, *keep_cols: str
) -> DataFrame:
    """Select ``file``, the zero-based row number within that file as ``output_col``, and ``keep_cols`` from a file scan.

    Each file split is read by one task, which assigns its rows consecutive ids, so no sort is needed. The
    ids are not stable across reads, so they are checkpointed.
    """
    position_cols = [
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row_id"),
    ]
    df = materialize(scan_df.select(file_col.alias("file"), *position_cols, *keep_cols))
    splits = df.groupBy("file", "block").agg(
        count("*").alias("size"), F.min("row_id").alias("first_id")
    )
    rows_before = F.sum("size").over(Window.partitionBy("file").orderBy("block")) - col(
        "size"
    )
    offsets = materialize(
        splits.select("file", "block", (rows_before - col("first_id")).alias("shift"))
    )
    with_offsets = lookup_join(df, offsets, ["file", "block"], col("block"), "inner")
    return with_offsets.select(
        "file", (col("row_id") + col("shift")).alias(output_col), *keep_cols
    )


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    max_rows: int = 0,
) -> DataFrame:
    """Add ``output_col``, the zero-based row number within each group, or globally if ``group_cols`` is empty.

    ``order_by`` must define a total order. Blocks are range partitions whose bounds come from sampling, so they
    are checkpointed to keep counting and numbering consistent. Pass ``max_rows``, an upper bound on the row
    count, to limit the block size and process each block in its own task.
    """
    num_partitions = compute_partition_count(df.sparkSession, max_rows)
    range_partitioned = (
        df.repartitionByRange(num_partitions, *group_cols, *order_by)
        if num_partitions
        else df.repartitionByRange(*group_cols, *order_by)
    )
    with_blocks = materialize(
        range_partitioned.withColumn("block", spark_partition_id())
    )
    block_partitioned = (
        with_blocks.repartitionById(num_partitions, "block")
        if num_partitions
        else with_blocks
    )
    if group_cols:
        # Only a block's first group can have rows in earlier blocks, so there is at most one nonzero offset per block.
        nonzero_offsets = _compute_block_offsets(with_blocks, group_cols).filter(
            "rows_before > 0"
        )
        return _add_row_number_from_offsets(
            block_partitioned,
            broadcast(nonzero_offsets),
            group_cols,
            order_by,
            output_col,
        )
    block_sizes = dict(sorted(with_blocks.groupBy("block").count().collect()))
    offset_rows = zip(
        block_sizes, accumulate(block_sizes.values(), initial=0), strict=False
    )
    offsets = create_small_df(
        df.sparkSession, offset_rows, "block int, rows_before bigint"
    )
    return _add_row_number_from_offsets(
        block_partitioned, broadcast(offsets), [], order_by, output_col
    )
