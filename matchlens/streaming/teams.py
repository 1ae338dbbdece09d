"""Team totals, form and clusters, updated incrementally from the result feed."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit

from matchlens.models.tiers import TierClusters
from matchlens.operators.history import (
    STATE_COUNTERS,
    TEAM_BLOCK_KEY,
    aggregate_block_states,
    get_latest_states,
    to_non_null_team_games,
)
from matchlens.operators.joins import broadcast_if_small, union_by_name
from matchlens.operators.ordering import line_block_id
from matchlens.operators.profiles import SUMMED_COLUMNS, explode_team_fixtures
from matchlens.schema import MATCH_KEY, PROFILE_COLUMNS
from matchlens.sources.scratch import materialize
from matchlens.sources.store import StoredTable
from matchlens.streaming.feed import (
    CurrentResults,
    to_change_records,
    latest_by_key,
    sum_by_key,
)

# ``appearances`` includes matches with a null date, so it is zero only when a team has no matches left.
TEAM_COUNTER_COLUMNS = ["appearances", *PROFILE_COLUMNS]
TEAM_COUNTER_SCHEMA = ", ".join(f"{name} bigint" for name in TEAM_COUNTER_COLUMNS)


def compute_team_deltas(changes: DataFrame) -> DataFrame:
    """Aggregate change records into signed deltas for each team's ``TEAM_COUNTER_COLUMNS``."""
    increments = {
        "appearances": lit(1),
        "games": col("match_date").isNotNull().cast("int"),
    }
    increments |= {name: col(name) for name in SUMMED_COLUMNS}
    agg_exprs = [
        F.sum(col("sign") * increment).alias(name)
        for name, increment in increments.items()
    ]
    return explode_team_fixtures(changes, keep=["sign"]).groupBy("team").agg(*agg_exprs)


class TeamTotals(CurrentResults):
    """All-time team totals. Superseded and withdrawn match versions are retracted by subtraction."""

    def __init__(self, spark: SparkSession, state_dir: str, matches: DataFrame) -> None:
        super().__init__(spark, state_dir, matches)
        self.totals = self._table(
            "totals", f"team string, {TEAM_COUNTER_SCHEMA}", sum_by_key(["team"])
        )

    def result(self) -> DataFrame:
        """Return the totals of every team with at least one appearance."""
        return self.totals.read().filter("appearances > 0").drop("appearances")

    def _start(self) -> None:
        self.totals.start_from(compute_team_deltas(to_change_records(self.matches)))

    def _apply(self, changes: DataFrame, version: int) -> None:
        self.totals.update(compute_team_deltas(changes), version)


class TeamForm(CurrentResults):
    """Each team's points, goal difference and form in every season.

    Form cannot be corrected by subtraction, because a withdrawal moves an older game back into the window.
    State is therefore kept per team and block of lines, and a batch recomputes only the affected blocks.
    """

    def __init__(self, spark: SparkSession, state_dir: str, matches: DataFrame) -> None:
        super().__init__(spark, state_dir, matches)
        counter_schema = ", ".join(f"{name} bigint" for name in STATE_COUNTERS)
        schema = f"season_id bigint, team string, block bigint, {counter_schema}, form string, version int"
        self.states = self._table("team_states", schema, latest_by_key(TEAM_BLOCK_KEY))

    def result(self) -> DataFrame:
        """Return the state of every non-null team after its last game of each season."""
        return get_latest_states(self.states.read().filter("games > 0"))

    def _start(self) -> None:
        self.states.start_from(
            aggregate_block_states(to_non_null_team_games(self.matches)).withColumn(
                "version", lit(0)
            )
        )

    def _apply(self, changes: DataFrame, version: int) -> None:
        affected_blocks = materialize(
            to_non_null_team_games(changes)
            .withColumn("block", line_block_id())
            .select(TEAM_BLOCK_KEY)
            .distinct()
        )
        buckets = self.messages.touched_by(changes)
        block_keys = broadcast_if_small(affected_blocks)

        def get_affected_games(matches: DataFrame) -> DataFrame:
            return (
                to_non_null_team_games(matches)
                .withColumn("block", line_block_id())
                .join(block_keys, TEAM_BLOCK_KEY, "left_semi")
            )

        latest_messages = self.messages.read(buckets, before=version + 1)
        base_games = get_affected_games(self.base.read(buckets)).join(
            latest_messages, MATCH_KEY, "left_anti"
        )
        new_states = aggregate_block_states(
            union_by_name(
                [
                    base_games,
                    get_affected_games(latest_messages.filter("NOT withdrawn")),
                ]
            )
        )
        # A block with no games left is written with a null state, a tombstone that masks its older versions.
        self.states.update(
            affected_blocks.join(new_states, TEAM_BLOCK_KEY, "left").withColumn(
                "version", lit(version)
            ),
            version,
        )


class TeamClusters(TeamTotals):
    """Team clusters whose centroids are updated as results arrive, without refitting.

    The initial model is ``TierClusters`` fitted on the base matches, and its scaling stays fixed. Each centroid is
    the mean of the current totals of the teams initially in its cluster, and each team is assigned to the nearest
    centroid. Both are derived from the current totals, so they are independent of message order and batching.
    """

    def result(self) -> DataFrame:
        """Return each team's initial and current cluster, whether it ``changed``, and its centroid's drift.

        A team that first appeared in the feed has a null ``initial_cluster`` and is not flagged as changed.
        """
        initial_model = TierClusters.load(self.spark, self._model_folder)
        initial_assignments = initial_model.place(self.totals.start.read()).selectExpr(
            "team AS starter", "cluster AS initial_cluster"
        )
        teams = materialize(
            super()
            .result()
            .join(initial_assignments, col("team").eqNullSafe(col("starter")), "left")
        )
        cluster_means = (
            initial_model.bounds.scale(teams)
            .groupBy("initial_cluster")
            .avg(*PROFILE_COLUMNS)
        )
        updated_centres = {
            cluster: centre for cluster, *centre in cluster_means.collect()
        }
        current_model = replace(
            initial_model,
            centres=[
                updated_centres.get(cluster, centre)
                for cluster, centre in enumerate(initial_model.centres)
            ],
        )
        drifts = [
            math.dist(old, new)
            for old, new in zip(
                initial_model.centres, current_model.centres, strict=True
            )
        ]
        return current_model.place(teams).select(
            "team",
            "initial_cluster",
            "cluster",
            coalesce(col("cluster") != col("initial_cluster"), lit(False)).alias(
                "changed"
            ),
            "squared_distance",
            get(current_model.centre_array(), "cluster").alias("centre"),
            get(lit(drifts).cast("array<double>"), "cluster").alias("centre_drift"),
        )

    @property
    def _model_folder(self) -> str:
        return f"{self.state_dir}/initial_model"

    def _start(self) -> None:
        super()._start()
        if not StoredTable(self.spark, self._model_folder).exists():
            TierClusters.fit(self.totals.start.read()).save(
                self.spark, self._model_folder
            )
