"""Cluster teams by their match results with an MLlib pipeline: aggregation, scaling and k-means."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import MinMaxScaler, Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    get,
    lit,
    posexplode,
)

from matchlens.functions.scaling import squared_distance
from matchlens.models.layout import canonical_layout
from matchlens.models.silhouette import with_silhouette_scores, with_mean_silhouette
from matchlens.operators.joins import union_by_name
from matchlens.operators.profiles import build_team_totals_stage
from matchlens.schema import PROFILE_COLUMNS
from matchlens.session import run_concurrently
from matchlens.sources.scratch import materialize
from matchlens.sources.tables import create_small_df

NUM_CLUSTERS = 3
SEED = 1
MAX_ITERATIONS = 20
# MLlib's default of 1e-4 is too coarse for normalised profiles, which lie close together.
TOLERANCE = 1e-9
MAX_FIT_ATTEMPTS = 10
SWEEP_K_VALUES = range(2, 9)
SWEEP_SCHEMA = "k int, cluster int, centre array<double>, teams bigint, cost double, silhouette double"

# "minmax" rescales each total to 0..1 across teams; "l1" divides a team's totals by their sum to control for
# the number of seasons played; "unit_variance" divides each total by its sample standard deviation.
SCALERS = {
    "minmax": MinMaxScaler,
    "l1": partial(Normalizer, p=1.0),
    "unit_variance": partial(StandardScaler, withStd=True, withMean=False),
}


def fit_scaler(totals: DataFrame, scaling: str) -> PipelineModel:
    """Fit a pipeline that adds the scaled ``features`` vector. ``totals`` must not be empty."""
    assembler = VectorAssembler(inputCols=PROFILE_COLUMNS, outputCol="totals")
    return Pipeline(
        stages=[assembler, SCALERS[scaling](inputCol="totals", outputCol="features")]
    ).fit(totals)


def fit_kmeans(vectors: DataFrame, k: int, seed: int = SEED) -> KMeansModel:
    """Fit k-means on ``features``, avoiding empty clusters unless there are fewer than ``k`` distinct vectors.

    MLlib's initialization can yield too few centres when there are many duplicate vectors. The fit is then retried
    with a new seed and more initialization steps.
    """
    # Unlike the block solver, the row solver accepts fewer than k initial centres.
    kmeans = KMeans(
        k=k,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        solver="row",
        predictionCol="cluster",
    )
    for attempt in range(MAX_FIT_ATTEMPTS):
        model = (
            kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt * k).fit(vectors)
        )
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_non_empty == k
            or num_non_empty
            == vectors.select(vector_to_array("features")).distinct().count()
        ):
            break
    return model


def fit_profile_model(
    totals: DataFrame, scaling: str, k: int = NUM_CLUSTERS, seed: int = SEED
) -> PipelineModel | None:
    """Fit the scaler and k-means to materialized ``totals``. Return None if the input is empty."""
    num_rows = totals.count()
    if not num_rows:
        return None
    scaler = fit_scaler(totals, scaling)
    vectors = materialize(
        scaler.transform(
            canonical_layout(totals, _get_key_columns(totals), num_rows)
        ).select("features")
    )
    return PipelineModel([*scaler.stages, fit_kmeans(vectors, k, seed)])


def build_match_pipeline(profile_model: PipelineModel) -> PipelineModel:
    """Build a pipeline that aggregates matches into team totals, scales them and assigns each team a ``cluster``."""
    return PipelineModel([build_team_totals_stage(), *profile_model.stages])


def scale_profiles(totals: DataFrame, scaling: str) -> DataFrame:
    """Replace the eight profile columns of ``totals`` with their scaled values."""
    if totals.isEmpty():
        return _cast_totals_to_double(totals)
    return (
        fit_scaler(totals, scaling)
        .transform(totals)
        .select(*_get_key_columns(totals), *_scaled_columns())
    )


def assign_clusters(totals: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each row's scaled profile, ``cluster`` and cluster ``centre``, with the mean ``silhouette``."""
    if model is None:
        column_types = {
            "cluster": "int",
            "centre": "array<double>",
            "silhouette": "double",
        }
        return _cast_totals_to_double(totals).withColumns(
            {name: lit(None).cast(dtype) for name, dtype in column_types.items()}
        )
    columns = [
        *_get_key_columns(totals),
        *_scaled_columns(),
        "cluster",
        _assigned_centre(model.stages[-1]),
    ]
    return with_mean_silhouette(materialize(model.transform(totals).select(columns)))


def cluster_profiles(
    totals: DataFrame, scaling: str, k: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Fit a model to ``totals`` and return the cluster assignments from ``assign_clusters``."""
    totals = materialize(totals)
    return assign_clusters(totals, fit_profile_model(totals, scaling, k, seed))


def build_centres_report(clustered: DataFrame) -> DataFrame:
    """Summarize ``assign_clusters`` output per cluster and feature: centre, cluster size and mean over all teams."""
    clusters = clustered.groupBy("cluster", "centre", "silhouette").agg(
        count("*").alias("teams")
    )
    overall_means = clustered.agg(array(*map(avg, PROFILE_COLUMNS))).scalar()
    return (
        clusters.withColumn("overall", overall_means)
        .select("*", posexplode(lit(PROFILE_COLUMNS)).alias("index", "feature"))
        .select(
            "cluster",
            "feature",
            get("centre", "index").alias("centre"),
            "teams",
            get("overall", "index").alias("overall_mean"),
            "silhouette",
        )
    )


def sweep_cluster_counts(
    totals: DataFrame, k_values: Sequence[int] = SWEEP_K_VALUES
) -> DataFrame:
    """Cluster min-max scaled profiles for each ``k``. Return centre, size and cost per cluster and silhouette per ``k``."""
    spark = totals.sparkSession
    totals = materialize(totals)
    num_rows, num_distinct = totals.agg(
        count("*"), count_distinct(*PROFILE_COLUMNS)
    ).first()
    k_values = [k for k in k_values if k <= num_distinct]
    if not k_values:
        return create_small_df(spark, [], SWEEP_SCHEMA)
    scaled = fit_scaler(totals, "minmax").transform(
        canonical_layout(totals, ["team"], num_rows)
    )
    vectors = materialize(scaled.select("team", "features", *_scaled_columns()))
    models = run_concurrently(
        spark, *(partial(fit_kmeans, vectors, k) for k in k_values)
    )
    clusterings = [
        model.transform(vectors).select(
            lit(k).alias("k"),
            "team",
            *PROFILE_COLUMNS,
            "cluster",
            _assigned_centre(model)
        )
        for k, model in zip(k_values, models, strict=True)
    ]
    k_window = Window.partitionBy("k")
    return (
        with_silhouette_scores(materialize(union_by_name(clusterings)), group="k")
        .groupBy("k", "cluster", "centre")
        .agg(
            count("*").alias("teams"),
            F.sum(squared_distance(PROFILE_COLUMNS, col("centre"))).alias("cost"),
            F.sum("score").alias("silhouette"),
        )
        .withColumn(
            "silhouette",
            F.sum("silhouette").over(k_window) / F.sum("teams").over(k_window),
        )
    )


def _get_key_columns(totals: DataFrame) -> list[str]:
    return [name for name in totals.columns if name not in PROFILE_COLUMNS]


def _cast_totals_to_double(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {name: col(name).cast("double") for name in PROFILE_COLUMNS}
    )


def _scaled_columns() -> list[Column]:
    values = vector_to_array(col("features"))
    return [values[index].alias(name) for index, name in enumerate(PROFILE_COLUMNS)]


def _assigned_centre(model: KMeansModel) -> Column:
    return get(
        lit([centre.tolist() for centre in model.clusterCenters()]), "cluster"
    ).alias("centre")
