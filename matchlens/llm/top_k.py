"""Exact top-k search by integer inner product, using distributed histogram selection.

Each query block is paired with each candidate block to form a tile, and every score is computed. Instead of scores,
a tile emits a histogram over each query's current score range. The histograms are summed across tiles, the bin
containing the kth highest score becomes the new range, and this repeats until the range is a single value. A final
pass keeps the scores at or above that threshold. Even with ties, a tile returns at most about 2k rows per query.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    size,
    transform,
    xxhash64,
)

from matchlens.sources.scratch import materialize

BIN_BITS = 9
BLOCK_CELLS = 1 << 21
MAX_SCORES_PER_BATCH = 1 << 19
# With squared norms below this limit, all scores and their pairwise differences fit in 64 bits.
MAX_SQUARED_NORM = 2.0**60
MAX_EXACT_DOUBLE_INT = 2**53


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` floor(scale * x) for each valid ``embedding``.

    Drops rows with a null id, and vectors that are null, contain a null or non-finite component, or have a norm
    large enough to overflow a score. Duplicate ids keep the vector that sorts first.
    """
    scaled_df = embeddings.select(
        "vec_id",
        transform("embedding", lambda x: x.cast("double") * scale).alias("scaled"),
    )
    squared_norm = aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x)
    valid_df = scaled_df.filter(
        col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )
    return valid_df.groupBy("vec_id").agg(
        F.min(transform("scaled", lambda x: floor(x))).alias("vector")
    )


@dataclass(frozen=True)
class _TilePlan:
    """Query and candidate block counts, the maximum vector dimension, and a bound on the absolute score."""

    query_blocks: int
    candidate_blocks: int
    dimensions: int
    bound: int

    def run(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        reducer: Callable,
        output_columns: list[str],
    ) -> DataFrame:
        """Apply ``reducer(queries, candidate ids, scores)`` to each tile in batches and concatenate the results."""

        def hash_to_block(key: str, num_blocks: int) -> Column:
            return pmod(xxhash64(key), lit(num_blocks)).cast("int")

        def explode_blocks(num_blocks: int) -> Column:
            return explode(sequence(lit(0), lit(num_blocks - 1)))

        def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            results = [
                np.array(reducer(*batch), np.int64)
                for batch in self._scores(query_block, candidate_block)
            ]
            return pa.table(
                list(
                    np.concatenate(
                        [np.zeros((len(output_columns), 0), np.int64), *results], axis=1
                    )
                ),
                output_columns,
            )

        grid_rows = self.query_blocks
        grid_columns = self.candidate_blocks
        keys = ["row", "column"]
        tiled_queries = queries.select(
            "*",
            hash_to_block("query_id", grid_rows).alias("row"),
            explode_blocks(grid_columns).alias("column"),
        )
        tiled_candidates = candidates.select(
            "*",
            explode_blocks(grid_rows).alias("row"),
            hash_to_block("vec_id", grid_columns).alias("column"),
        )
        # Tiles are compute-heavy for their size, so fix the partition count to stop AQE from coalescing them.
        left, right = (
            df.repartition(2 * grid_rows * grid_columns, *keys).groupBy(*keys)
            for df in (tiled_queries, tiled_candidates)
        )
        return left.cogroup(right).applyInArrow(
            process_tile, ", ".join(f"{name} bigint" for name in output_columns)
        )

    def _matrix(self, vectors: pa.ChunkedArray) -> np.ndarray:
        matrix = np.zeros(
            (len(vectors), self.dimensions),
            np.float64 if self.bound < MAX_EXACT_DOUBLE_INT else np.int64,
        )
        mask = (
            np.arange(self.dimensions)
            < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        matrix[mask] = pc.list_flatten(vectors).to_numpy()
        return matrix

    def _scores(
        self, query_block: pa.Table, candidate_block: pa.Table
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        """Yield score batches with candidates sorted by id. Self-matches get a sentinel score below every range."""
        if not len(candidate_block):
            return
        candidate_block = candidate_block.sort_by("vec_id")
        ids = candidate_block["vec_id"].to_numpy()
        matrix = self._matrix(candidate_block["vector"]).T
        batch_size = ceil(MAX_SCORES_PER_BATCH / (len(ids) + (1 << BIN_BITS)))
        for start in range(0, len(query_block), batch_size):
            queries = query_block.slice(start, batch_size)
            scores = (self._matrix(queries["query"]) @ matrix).astype(np.int64)
            scores[queries["query_id"].to_numpy()[:, None] == ids] = -self.bound - 1
            yield queries, ids, scores


def _count_top_bins(
    k: int, shift: int, queries: pa.Table, _: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Return each query's counts for the bins covering this tile's top k scores. The top bin has no upper bound."""
    num_bins = (1 << BIN_BITS) + 2
    bins = np.clip(
        (scores - queries["low"].to_numpy()[:, None]) >> shift, -1, 1 << BIN_BITS
    )
    flat_indices = bins + (np.arange(len(queries)) * num_bins + 1)[:, None]
    counts = np.bincount(
        flat_indices.ravel(), minlength=len(queries) * num_bins
    ).reshape(-1, num_bins)[:, 1:]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, columns = np.nonzero((counts > 0) & (counts_above < k))
    return [queries["query_id"].to_numpy()[rows], columns, counts[rows, columns]]


def _select_top_scores(
    k: int, queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> list[np.ndarray]:
    """Select the scores above each query's kth highest score, plus up to k ties with the smallest ids."""
    thresholds = queries["low"].to_numpy()
    rows, columns = np.nonzero(scores >= thresholds[:, None])
    ties = np.flatnonzero(scores[rows, columns] == thresholds[rows])
    excess_ties = ties[
        np.arange(len(ties)) - np.searchsorted(rows[ties], rows[ties]) >= k
    ]
    rows = np.delete(rows, excess_ties)
    columns = np.delete(columns, excess_ties)
    return [queries["query_id"].to_numpy()[rows], ids[columns], scores[rows, columns]]


def _plan_tiles(
    queries: DataFrame, candidates: DataFrame, block_cells: int
) -> _TilePlan:
    all_vectors = queries.withColumn("asked", lit(True)).union(
        candidates.withColumn("asked", lit(False))
    )
    squared_norm = aggregate("query", lit(0).cast("bigint"), lambda acc, x: acc + x * x)
    stats = all_vectors.agg(
        count_if("asked"),
        count_if(~col("asked")),
        F.max(size("query")),
        F.max(squared_norm),
    ).first()
    num_queries, num_candidates, dimensions, bound = (value or 1 for value in stats)
    rows_per_block = max(block_cells // dimensions, 1)
    parallelism = min(
        candidates.sparkSession.sparkContext.defaultParallelism,
        ceil(num_queries * num_candidates / MAX_SCORES_PER_BATCH),
    )
    query_blocks = ceil(num_queries / rows_per_block)
    return _TilePlan(
        query_blocks,
        ceil(max(num_candidates / rows_per_block, parallelism / query_blocks)),
        dimensions,
        bound,
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return up to ``k`` best matches per query as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantise``. Candidates are scanned once per pass. Self-matches are
    excluded, ties are broken by the smaller id, and shorter vectors are zero-padded. Each task holds two blocks of
    about ``block_cells`` components; each side is replicated once per block of the other.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1; got {k}")
    candidates = candidates.select("vec_id", "vector")
    queries = materialize(
        queries.select(col("vec_id").alias("query_id"), col("vector").alias("query"))
    )
    plan = _plan_tiles(queries, candidates, block_cells)
    ranges = queries.withColumn("low", lit(-plan.bound).cast("bigint"))
    shift = (2 * plan.bound).bit_length()
    bin_desc_window = Window.partitionBy("query_id").orderBy(desc("bin"))
    while shift > 0:
        shift = max(shift - BIN_BITS, 0)
        counts = plan.run(
            ranges,
            candidates,
            partial(_count_top_bins, k, shift),
            ["query_id", "bin", "scores"],
        )
        histograms = counts.groupBy("query_id", "bin").agg(
            F.sum("scores").alias("scores")
        )
        cumulative_counts = histograms.withColumn(
            "above", F.sum("scores").over(bin_desc_window) - col("scores")
        )
        kth_bins = (
            cumulative_counts.filter(col("above") < k)
            .groupBy("query_id")
            .agg(F.min("bin").alias("bin"))
        )
        lower_bound = (col("low") + shiftleft("bin", shift)).alias("low")
        ranges = materialize(
            ranges.join(kth_bins, "query_id").select("query_id", "query", lower_bound)
        )
    top_scores = plan.run(
        ranges,
        candidates,
        partial(_select_top_scores, k),
        ["query_id", "vec_id", "score"],
    )
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    return top_scores.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )
