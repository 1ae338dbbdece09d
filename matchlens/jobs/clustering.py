"""Jobs that cluster teams from a directory tree of season files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.jobs.console import show
from matchlens.models.clustering import (
    NUM_CLUSTERS,
    assign_clusters,
    build_centres_report,
    fit_profile_model,
    build_match_pipeline,
)
from matchlens.operators.profiles import compute_totals_and_invalid_matches
from matchlens.schema import PROFILE_COLUMNS
from matchlens.session import run_concurrently
from matchlens.sources.season_files import SeasonArchive
from matchlens.sources.store import publish, publish_model


def cluster_teams(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    scaling: str = "minmax",
    k: int = NUM_CLUSTERS,
) -> DataFrame:
    """Cluster teams on their scaled all-time totals and show the first rows with the silhouette score.

    Publishes ``clusters``, ``set_aside`` (matches with a missing numeric value or an unknown result) and
    ``model`` (a fitted pipeline that maps match rows to clusters). Returns ``clusters``.
    """
    totals_df, invalid_df = compute_totals_and_invalid_matches(
        SeasonArchive.from_folder(spark, input_dir).matches()
    )
    model = fit_profile_model(totals_df, scaling, k)
    tables = {"clusters": assign_clusters(totals_df, model), "set_aside": invalid_df}
    write_tasks = [partial(publish, spark, output_dir, **tables)]
    if model is not None:
        write_tasks.append(
            partial(publish_model, spark, output_dir, build_match_pipeline(model))
        )
    clusters_df = run_concurrently(spark, *write_tasks)[0]["clusters"]
    _show_clusters(clusters_df)
    return clusters_df


def report_centres(
    spark: SparkSession, input_dir: str, output_dir: str, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Store the team totals, cluster teams by playing style and show the cluster centres.

    Publishes ``team_totals``, ``set_aside``, ``clusters`` and ``centres``. Returns ``centres``.
    """
    totals_df, invalid_df = compute_totals_and_invalid_matches(
        SeasonArchive.from_folder(spark, input_dir).matches()
    )
    totals_df = publish(spark, output_dir, team_totals=totals_df, set_aside=invalid_df)[
        "team_totals"
    ]
    assignments_df = assign_clusters(totals_df, fit_profile_model(totals_df, "l1", k))
    clusters_df = publish(spark, output_dir, clusters=assignments_df)["clusters"]
    _show_clusters(clusters_df)
    centres_df = publish(spark, output_dir, centres=build_centres_report(clusters_df))[
        "centres"
    ]
    show("Cluster centres", centres_df, "cluster", "feature")
    return centres_df


def _show_clusters(clusters_df: DataFrame) -> None:
    profile_cols = [F.round(name, 4).alias(name) for name in PROFILE_COLUMNS]
    show(
        "Teams, their profiles and clusters",
        clusters_df.select("team", *profile_cols, "cluster", "silhouette"),
    )
