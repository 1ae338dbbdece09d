"""Deterministic clustering: tiers ranked by points, and k-means initialised from those tiers."""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_first, col, desc, lit, struct

from matchlens.functions.scaling import MIDPOINT, min_max_scale, nearest_centre
from matchlens.models.clustering import NUM_CLUSTERS, MAX_ITERATIONS
from matchlens.models.iterative import fit_solvers, pack_row_blocks
from matchlens.models.lloyd import LloydSolver
from matchlens.models.silhouette import with_silhouette_scores
from matchlens.operators.ordering import add_row_number
from matchlens.schema import PROFILE_COLUMNS
from matchlens.sources.scratch import materialize
from matchlens.sources.store import StoredTable
from matchlens.sources.tables import create_small_df

SAVED_MODEL_SCHEMA = "feature string, low bigint, high bigint, centres array<double>"


@dataclass(frozen=True)
class ProfileBounds:
    """The minimum and maximum of each profile column."""

    ranges: dict[str, tuple[int, int]]

    @classmethod
    def fit(cls, totals: DataFrame) -> Self:
        min_max = totals.agg(
            *(array(F.min(name), F.max(name)).alias(name) for name in PROFILE_COLUMNS)
        ).first()
        return cls(
            {
                name: (low or 0, high or 0)
                for name, (low, high) in min_max.asDict().items()
            }
        )

    def scale(self, totals: DataFrame) -> DataFrame:
        """Min-max scale ``totals`` with these bounds, without clipping."""
        return totals.withColumns(
            {
                name: min_max_scale(col(name), lit(low), lit(high), MIDPOINT)
                for name, (low, high) in self.ranges.items()
            }
        )

    def exceeded(self) -> Column:
        """Return a boolean column that is true when any profile column is out of bounds."""
        return reduce(
            or_, (~col(name).between(*bounds) for name, bounds in self.ranges.items())
        )


def with_tiers(totals: DataFrame, num_tiers: int = NUM_CLUSTERS) -> DataFrame:
    """Add ``tier``, a zero-based ``ntile`` by points descending, then team name, without a single-partition sort."""
    tier_size, remainder = divmod(totals.count(), num_tiers)
    tier_starts = [
        tier * tier_size + min(tier, remainder) for tier in range(1, num_tiers)
    ]
    tier = sum(
        ((col("position") >= start).cast("int") for start in tier_starts), lit(0)
    )
    ranked = add_row_number(
        totals, [], [desc("points"), asc_nulls_first("team")], "position"
    )
    return ranked.withColumn("tier", tier).drop("position")


@dataclass(frozen=True)
class TierClusters:
    """Min-max ``bounds`` and k-means ``centres``, with centre ``i`` initialised to the mean of tier ``i``."""

    bounds: ProfileBounds
    centres: list[list[float]]

    @classmethod
    def fit(cls, totals: DataFrame, max_iterations: int = MAX_ITERATIONS) -> Self:
        """Fit the model to materialized ``totals``. The result does not depend on the Spark cluster or partitioning."""
        bounds = ProfileBounds.fit(totals)
        tier_means = (
            bounds.scale(with_tiers(totals))
            .groupBy("tier")
            .avg(*PROFILE_COLUMNS)
            .collect()
        )
        if not tier_means:
            return cls(bounds, [])
        initial_centres = np.array([mean for _, *mean in sorted(tier_means)])
        blocks = pack_row_blocks(bounds.scale(totals).select(PROFILE_COLUMNS))
        [centres] = fit_solvers(blocks, [LloydSolver(initial_centres, max_iterations)])
        return cls(bounds, centres.tolist())

    def centre_array(self) -> Column:
        """Return the centres as an array column, ordered by cluster index."""
        return lit(self.centres).cast("array<array<double>>")

    def place(self, totals: DataFrame) -> DataFrame:
        """Add the nearest ``cluster`` and the ``squared_distance`` to it; both are null if the model has no centres."""
        scaled = self.bounds.scale(
            totals.select(*PROFILE_COLUMNS, struct("*").alias("row"))
        )
        assigned = scaled.withColumn(
            "nearest", nearest_centre(PROFILE_COLUMNS, self.centre_array())
        )
        return assigned.select("row.*", "nearest.cluster", "nearest.squared_distance")

    def assign(self, totals: DataFrame) -> DataFrame:
        """Return each team's cluster, squared distance and ``out_of_range`` flag; empty if the model has no centres."""
        assigned = self.place(totals).filter(lit(bool(self.centres)))
        return assigned.select(
            "team",
            "cluster",
            "squared_distance",
            self.bounds.exceeded().alias("out_of_range"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path`` as a table with one row per profile column."""
        rows = [
            (
                name,
                *self.bounds.ranges[name],
                [centre[index] for centre in self.centres],
            )
            for index, name in enumerate(PROFILE_COLUMNS)
        ]
        StoredTable(spark, path).replace(
            create_small_df(spark, rows, SAVED_MODEL_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved to ``path``."""
        rows_by_feature = {
            row.feature: row for row in StoredTable(spark, path).read().collect()
        }
        bounds = ProfileBounds(
            {
                name: (rows_by_feature[name].low, rows_by_feature[name].high)
                for name in PROFILE_COLUMNS
            }
        )
        coordinates = (rows_by_feature[name].centres for name in PROFILE_COLUMNS)
        return cls(bounds, [list(centre) for centre in zip(*coordinates, strict=True)])


def compute_tier_silhouettes(totals: DataFrame) -> DataFrame:
    """Return each team's ``tier`` and silhouette ``score`` on min-max profiles, as a baseline for fitted clusters."""
    totals = materialize(totals)
    tiered = materialize(ProfileBounds.fit(totals).scale(with_tiers(totals)))
    return with_silhouette_scores(tiered, cluster="tier").select(
        "team", "tier", "score"
    )
