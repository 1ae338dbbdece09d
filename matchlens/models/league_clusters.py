"""K-means clustering of min-max scaled team profiles, fitted independently per league in one job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, sequence, size, struct, transform

from matchlens.functions.hashing import hash_salt, hash_uniform
from matchlens.functions.scaling import MIDPOINT, min_max_scale, nearest_centre
from matchlens.models.clustering import NUM_CLUSTERS, MAX_ITERATIONS, SEED
from matchlens.models.iterative import fit_per_group
from matchlens.models.lloyd import KMeansPlusPlusSolver
from matchlens.models.silhouette import with_mean_silhouette
from matchlens.operators.joins import lookup_join
from matchlens.operators.profiles import compute_team_totals
from matchlens.operators.seasons import join_by_season
from matchlens.schema import PROFILE_COLUMNS
from matchlens.sources.scratch import materialize


def _build_league_profiles(matches: DataFrame, seasons: DataFrame) -> DataFrame:
    """Compute team totals per league and min-max scale them within each league."""
    leagues = seasons.filter("league IS NOT NULL").select("season_id", "league")
    totals = materialize(
        compute_team_totals(
            join_by_season(matches, leagues, "inner"), within=["league"]
        )
    )
    bound_aggs = [
        struct(*(agg_fn(name).alias(name) for name in PROFILE_COLUMNS))
        for agg_fn in (F.min, F.max)
    ]
    bounds = materialize(
        totals.groupBy("league").agg(
            bound_aggs[0].alias("low"), bound_aggs[1].alias("high")
        )
    )
    scaled_cols = [
        min_max_scale(
            col(name), col(f"low.{name}"), col(f"high.{name}"), MIDPOINT
        ).alias(name)
        for name in PROFILE_COLUMNS
    ]
    return lookup_join(totals, bounds, ["league"], hash_salt("team")).select(
        "league", "team", *scaled_cols
    )


def _unflatten(parameters: Column) -> Column:
    num_features = len(PROFILE_COLUMNS)
    start_indices = sequence(lit(1), size(parameters), lit(num_features))
    return transform(
        start_indices, lambda start: F.slice(parameters, start, num_features)
    )


def cluster_per_league(
    matches: DataFrame, seasons: DataFrame, k: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return the scaled profile, ``cluster``, ``centre`` and league-level ``silhouette`` for each league and team."""
    profiles = materialize(_build_league_profiles(matches, seasons))
    random_cols = {
        f"draw_{index}": hash_uniform(lit(seed), lit(index), "team")
        for index in range(k)
    }
    models = fit_per_group(
        profiles.withColumns(random_cols),
        "league",
        ["team"],
        [*PROFILE_COLUMNS, *random_cols],
        KMeansPlusPlusSolver(k, MAX_ITERATIONS),
    )
    centres = materialize(
        models.select("league", _unflatten(col("parameters")).alias("centres"))
    )
    clustered = (
        lookup_join(profiles, centres, ["league"], hash_salt("team"))
        .withColumn(
            "cluster", nearest_centre(PROFILE_COLUMNS, col("centres"))["cluster"]
        )
        .withColumn("centre", get("centres", "cluster"))
        .drop("centres")
    )
    return with_mean_silhouette(materialize(clustered), group="league")
