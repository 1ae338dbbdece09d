"""Column expressions for feature scaling and distance calculations."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    col,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

# Min-max scaled value for a total that is constant across all teams.
MIDPOINT = 0.5


def min_max_scale(
    value: Column, low: Column, high: Column, if_constant: float | None = None
) -> Column:
    """Scale ``value`` so ``low`` maps to 0 and ``high`` to 1, unclipped. Returns ``if_constant`` if they are equal."""
    return when(high == low, lit(if_constant)).otherwise(
        try_divide(value - low, high - low)
    )


def z_score(value: Column, mean: float, stddev: float) -> Column:
    """Return the z-score of ``value``, or 0 if the standard deviation is zero. Nulls are preserved."""
    return (value - mean) / stddev if stddev else when(value.isNotNull(), 0.0)


def squared_distance(
    columns: Sequence[str], centre: Sequence[float] | Column
) -> Column:
    """Return the squared Euclidean distance from ``columns`` to a centre, given as numbers or an array column."""
    diffs = (col(name) - centre[index] for index, name in enumerate(columns))
    return reduce(add, (diff * diff for diff in diffs))


def nearest_centre(columns: Sequence[str], centres: Column) -> Column:
    """Return a ``squared_distance`` and ``cluster`` struct for the nearest centre. Ties go to the lowest index."""

    def to_distance_struct(centre: Column, index: Column) -> Column:
        return struct(
            squared_distance(columns, centre).alias("squared_distance"),
            index.alias("cluster"),
        )

    return array_min(transform(centres, to_distance_struct))
