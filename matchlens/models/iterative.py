"""Iterative fitting of many small models in shared passes over a table.

MLlib fits one model at a time. Cross-validation, backtests and per-league models need dozens to millions
of them, so each pass here reduces blocks of rows to fixed-size summaries for all unfinished models at
once. Passes exchange only summaries and parameters, and no model's rows have to fit in a single task.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, floor, lit, pmod, xxhash64

from matchlens.functions.hashing import hash_salt
from matchlens.operators.joins import lookup_join
from matchlens.sources.scratch import materialize

# Maximum number of rows of one group to hold in memory at once.
TASK_ROWS = 50_000
# Maximum number of summaries to merge in a single task or on the driver.
MERGE_FAN_IN = 256

BatchIterator = Iterator[pa.RecordBatch]


class Solver(Protocol):
    """An iterative solver that accesses the data only through mergeable per-block summaries."""

    def start(self) -> Any:
        """Return the initial state."""

    def summarise(self, state: Any, rows: np.ndarray) -> Any:
        """Compute the summary of one block of rows for the current ``state``."""

    def merge(self, left: Any, right: Any) -> Any:
        """Merge two partial summaries."""

    def advance(self, state: Any, summary: Any) -> tuple[Any, np.ndarray | None]:
        """Return the next state and the fitted parameters, which are None until the fit has finished."""


def to_matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert the given Arrow columns to a matrix of doubles with one row per record."""
    return np.column_stack([np.asarray(table[name], dtype=float) for name in columns])


def pack_row_blocks(df: DataFrame) -> DataFrame:
    """Materialize numeric ``df`` as one pickled matrix per ``block`` to avoid converting it on every pass."""

    def pack_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                {"block": [pickle.dumps(to_matrix(batch, batch.schema.names))]}
            )

    return materialize(df.mapInArrow(pack_batches, "block binary"))


def fit_solvers(
    blocks: DataFrame, solvers: Sequence[Solver]
) -> list[np.ndarray | None]:
    """Fit each solver to the output of ``pack_row_blocks`` and return its parameters, or None if there are no rows."""
    states = dict(enumerate(solver.start() for solver in solvers))
    parameters = [None] * len(solvers)
    while states:
        summaries = _summarise_table(blocks, solvers, states)
        if summaries is None:
            break
        for index, summary in summaries.items():
            states[index], parameters[index] = solvers[index].advance(
                states[index], summary
            )
        states = {
            index: state for index, state in states.items() if parameters[index] is None
        }
    return parameters


def _summarise_table(
    blocks: DataFrame, solvers: Sequence[Solver], states: dict[int, Any]
) -> dict[int, Any] | None:
    def summarise_block(rows: np.ndarray) -> dict[int, Any]:
        return {
            index: solvers[index].summarise(state, rows)
            for index, state in states.items()
        }

    def merge_summaries(left: dict[int, Any], right: dict[int, Any]) -> dict[int, Any]:
        return {
            index: solvers[index].merge(left[index], right[index]) for index in left
        }

    def reduce_partitions(df: DataFrame, map_fn: Any) -> DataFrame:
        """Apply ``map_fn`` to each unpickled value and merge the results into one ``summary`` per partition."""

        def reduce_batches(batches: BatchIterator) -> BatchIterator:
            partials = (
                map_fn(pickle.loads(value.as_buffer()))
                for batch in batches
                for value in batch[0]
            )
            if (first := next(partials, None)) is not None:
                yield pa.RecordBatch.from_pydict(
                    {
                        "summary": [
                            pickle.dumps(reduce(merge_summaries, partials, first))
                        ]
                    }
                )

        return df.mapInArrow(reduce_batches, "summary binary")

    summaries, num_partitions = (
        reduce_partitions(blocks, summarise_block),
        blocks.rdd.getNumPartitions(),
    )
    while num_partitions > MERGE_FAN_IN:
        num_partitions = math.ceil(num_partitions / MERGE_FAN_IN)
        summaries = reduce_partitions(
            summaries.repartition(num_partitions), lambda summary: summary
        )
    partials = [pickle.loads(row.summary) for row in summaries.collect()]
    return reduce(merge_summaries, partials) if partials else None


def fit_per_group(
    df: DataFrame,
    group: str,
    key: Sequence[str],
    columns: Sequence[str],
    solver: Solver,
) -> DataFrame:
    """Fit ``solver`` to each non-null ``group`` and return one row of flattened ``parameters`` per group.

    Groups of up to ``TASK_ROWS`` rows are fitted entirely within one task. Larger groups are sharded by
    their unique ``key`` and fitted in distributed passes. ``df`` is read several times.
    """
    df = df.select(group, *key, *columns)
    group_schema = f"{group} {df.schema[group].dataType.simpleString()}"
    fitted_schema = f"{group_schema}, parameters array<double>"

    def fit_in_task(table: pa.Table) -> pa.Table:
        matrix = to_matrix(
            table.sort_by([(name, "ascending") for name in key]), columns
        )
        state, parameters = solver.start(), None
        while parameters is None:
            state, parameters = solver.advance(state, solver.summarise(state, matrix))
        return pa.table({group: table[group][:1], "parameters": [parameters.ravel()]})

    def pack_shard(table: pa.Table) -> pa.Table:
        return table.select([group, "shard"])[:1].append_column(
            "block", [[pickle.dumps(to_matrix(table, columns))]]
        )

    shard_counts = df.groupBy(group).agg(ceil(count("*") / TASK_ROWS).alias("shards"))
    large_groups = materialize(shard_counts.filter("shards > 1"))
    if large_groups.isEmpty():
        return df.groupBy(group).applyInArrow(fit_in_task, fitted_schema)
    joined = lookup_join(df, large_groups, [group], hash_salt(*key))
    small_group_models = (
        joined.filter("shards IS NULL")
        .groupBy(group)
        .applyInArrow(fit_in_task, fitted_schema)
    )
    sharded = joined.filter("shards IS NOT NULL").withColumn(
        "shard", pmod(xxhash64(*key), "shards")
    )
    blocks = materialize(
        sharded.groupBy(group, "shard").applyInArrow(
            pack_shard, f"{group_schema}, shard bigint, block binary"
        )
    )
    return small_group_models.unionByName(
        _fit_sharded(blocks, large_groups.select(group), group_schema, solver)
    )


def _fit_sharded(
    blocks: DataFrame, groups: DataFrame, group_schema: str, solver: Solver
) -> DataFrame:
    """Fit groups that span several blocks, joining a DataFrame of solver states to the blocks on each pass."""
    group = groups.columns[0]

    def summarise_blocks(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            pairs = zip(
                batch["state"].to_pylist(), batch["block"].to_pylist(), strict=True
            )
            summaries = [
                pickle.dumps(solver.summarise(*map(pickle.loads, pair)))
                for pair in pairs
            ]
            yield batch.select([group, "shard", "state"]).append_column(
                "summary", summaries
            )

    def merge_summaries(table: pa.Table) -> Any:
        return reduce(
            solver.merge,
            map(pickle.loads, table.sort_by("shard")["summary"].to_pylist()),
        )

    def merge_shards(table: pa.Table) -> pa.Table:
        return table.select([group, "shard", "state"])[:1].append_column(
            "summary", [[pickle.dumps(merge_summaries(table))]]
        )

    def advance_state(table: pa.Table) -> pa.Table:
        state, parameters = solver.advance(
            pickle.loads(table["state"][0].as_py()), merge_summaries(table)
        )
        flat_parameters = pa.array(
            [None if parameters is None else parameters.ravel()], pa.list_(pa.float64())
        )
        return pa.table(
            {
                group: table[group][:1],
                "state": [pickle.dumps(state)],
                "parameters": flat_parameters,
            }
        )

    summary_schema = f"{group_schema}, shard bigint, state binary, summary binary"
    states = groups.withColumn("state", lit(pickle.dumps(solver.start())))
    fitted_dfs = []
    while not states.isEmpty():
        updated_states = materialize(
            lookup_join(blocks, states, [group], col("shard"), "inner")
            .mapInArrow(summarise_blocks, summary_schema)
            .withColumn("shard", floor(col("shard") / MERGE_FAN_IN))
            .groupBy(group, "shard")
            .applyInArrow(merge_shards, summary_schema)
            .groupBy(group)
            .applyInArrow(
                advance_state, f"{group_schema}, state binary, parameters array<double>"
            )
        )
        fitted_dfs.append(updated_states.filter("parameters IS NOT NULL").drop("state"))
        states = updated_states.filter("parameters IS NULL").drop("parameters")
    return reduce(DataFrame.union, fitted_dfs)
