"""Queries that aggregate team statistics and cluster the teams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchlens.jobs.clustering import cluster_teams, report_centres
from matchlens.jobs.tables import build_fixtures
from matchlens.models import clustering
from matchlens.models.league_clusters import cluster_per_league
from matchlens.models.tiers import TierClusters, compute_tier_silhouettes
from matchlens.operators import profiles
from matchlens.operators.joins import union_by_name
from matchlens.operators.seasons import filter_complete_seasons
from matchlens.plans.inputs import load_packed_archive, unpack_season_files
from matchlens.session import run_concurrently
from matchlens.sources.scratch import materialize, new_scratch_path
from matchlens.sources.tables import load_table


def team_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each match into two rows, one for the home team and one for the away team."""
    return build_fixtures(
        load_table(spark, data_dir, "matches"), new_scratch_path(spark, "fixtures")
    )


def team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games, points, goals, shots and shots on target by team across all seasons."""
    return profiles.compute_team_totals(load_table(spark, data_dir, "matches"))


def scaled_team_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each of the three scalers to the team totals, to compare the resulting clustering features."""
    totals = materialize(team_totals(spark, data_dir))
    return union_by_name(
        clustering.scale_profiles(totals, scaling).select(
            lit(scaling).alias("scaling"), "*"
        )
        for scaling in clustering.SCALERS
    )


def cluster_teams_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the season files, cluster teams (k=3) on min-max scaled totals and report the silhouette score."""
    return cluster_teams(
        spark,
        unpack_season_files(spark, data_dir),
        new_scratch_path(spark, "clusters"),
        "minmax",
    )


def cluster_teams_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the season files and cluster teams (k=3) by playing style, L1-normalising to control for seasons played."""
    return cluster_teams(
        spark,
        unpack_season_files(spark, data_dir),
        new_scratch_path(spark, "clusters"),
        "l1",
    )


def cluster_centres_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a totals table from the season files and report centroids and sizes of the three playing-style clusters."""
    return report_centres(
        spark, unpack_season_files(spark, data_dir), new_scratch_path(spark, "centres")
    )


def cluster_teams_unit_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams (k=3) on totals scaled to unit standard deviation."""
    return clustering.cluster_profiles(team_totals(spark, data_dir), "unit_variance")


def cluster_team_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each team's complete seasons by playing style, to show style changes between seasons."""
    matches = filter_complete_seasons(load_table(spark, data_dir, "matches"))
    return clustering.cluster_profiles(
        profiles.compute_team_totals(matches, within=["season_id"]), "l1"
    )


def cluster_teams_per_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams on min-max scaled totals, separately for each league."""
    return cluster_per_league(
        load_table(spark, data_dir, "matches"), load_table(spark, data_dir, "seasons")
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering cost and silhouette score for k from 2 to 8, to help choose k."""
    return clustering.sweep_cluster_counts(team_totals(spark, data_dir))


def point_tier_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for three points-based tiers, as a baseline for the fitted clusters."""
    return compute_tier_silhouettes(team_totals(spark, data_dir))


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means initialised from the points tiers, so results don't depend on Spark cluster size or partitioning."""
    totals = materialize(team_totals(spark, data_dir))
    return TierClusters.fit(totals).assign(totals).drop("out_of_range")


def assign_new_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save clusters on the match table, then assign the teams in the season files without refitting."""
    model_dir = new_scratch_path(spark, "team-clusters")
    new_team_totals, _ = run_concurrently(
        spark,
        lambda: materialize(
            profiles.compute_team_totals(load_packed_archive(spark, data_dir).matches())
        ),
        lambda: TierClusters.fit(materialize(team_totals(spark, data_dir))).save(
            spark, model_dir
        ),
    )
    return TierClusters.load(spark, model_dir).assign(new_team_totals)
