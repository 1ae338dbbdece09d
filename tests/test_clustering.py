"""Tests for team clustering: k-means invariants, determinism, model persistence and degenerate inputs."""

import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql.functions import col

from matchlens.jobs.clustering import cluster_teams, report_centres
from matchlens.models import iterative
from matchlens.models.clustering import (
    cluster_profiles,
    scale_profiles,
    sweep_cluster_counts,
)
from matchlens.models.league_clusters import cluster_per_league
from matchlens.models.tiers import TierClusters, compute_tier_silhouettes
from matchlens.operators.profiles import (
    compute_team_totals,
    build_team_totals_stage,
    compute_totals_and_invalid_matches,
    get_invalid_matches,
)
from matchlens.plans import teams
from matchlens.plans.inputs import load_packed_archive, unpack_season_files
from matchlens.plans.teams_sql import SCALED_TEAM_PROFILES, TEAM_FIXTURES
from matchlens.schema import PROFILE_COLUMNS
from matchlens.sources.store import read_published, read_published_model
from matchlens.sources.tables import load_table
from tests.brute_force import silhouette, squared_distances
from tests.compare import assert_same_rows, run_sql
from tests.leagues import make_totals_table


def assert_cluster_invariants(clusters_pdf):
    """Assert nearest-centre assignment, no avoidable empty clusters, convergence and a correct silhouette score."""
    profiles = clusters_pdf[PROFILE_COLUMNS].to_numpy()
    clusters = clusters_pdf.cluster.to_numpy()
    centres = np.stack(clusters_pdf.centre)
    costs = ((profiles - centres) ** 2).sum(axis=1)
    assert (
        costs
        <= squared_distances(profiles, np.unique(centres, axis=0)).min(axis=1) + 1e-12
    ).all()
    assert set(clusters) == set(range(min(3, len(np.unique(profiles, axis=0)))))
    means = (
        clusters_pdf.groupby("cluster")[PROFILE_COLUMNS].transform("mean").to_numpy()
    )
    assert costs.sum() <= 1.02 * ((profiles - means) ** 2).sum() + 1e-12
    expected = silhouette(profiles, clusters)
    np.testing.assert_allclose(
        clusters_pdf.silhouette.astype(float),
        np.nan if expected is None else expected,
        atol=1e-9,
    )


def test_unit_variance_clustering_scales_totals_by_stddev(spark, awkward_dir):
    clusters = teams.cluster_teams_unit_variance(spark, awkward_dir)
    assert_cluster_invariants(clusters.toPandas())
    scaled_sql = f"SELECT * EXCLUDE (scaling) FROM ({SCALED_TEAM_PROFILES}) WHERE scaling = 'unit_variance'"
    assert_same_rows(
        clusters.select("team", *PROFILE_COLUMNS), run_sql(scaled_sql, awkward_dir)
    )


def test_season_clustering_uses_l1_normalized_totals_of_complete_seasons(
    spark, awkward_dir
):
    clusters = teams.cluster_team_seasons(spark, awkward_dir)
    assert_cluster_invariants(clusters.toPandas())
    total_exprs = [
        "count(match_date)",
        *(f"sum({name})" for name in PROFILE_COLUMNS[1:]),
    ]
    l1_norm = " + ".join(f"abs({total})" for total in total_exprs)
    normalized_sql = f"""
        SELECT season_id, team, {", ".join(f"{total} / ({l1_norm})" for total in total_exprs)} FROM ({TEAM_FIXTURES})
        WHERE season_id IN (SELECT season_id FROM matches GROUP BY season_id HAVING count(*) = 380)
        GROUP BY season_id, team
    """
    assert_same_rows(
        clusters.select("season_id", "team", *PROFILE_COLUMNS),
        run_sql(normalized_sql, awkward_dir),
    )


def test_published_model_reproduces_clusters_from_match_rows(
    spark, awkward_dir, tmp_path, capsys
):
    clusters = cluster_teams(
        spark, unpack_season_files(spark, awkward_dir), str(tmp_path), "minmax"
    )
    assert_cluster_invariants(clusters.toPandas())
    assert "silhouette" in capsys.readouterr().out
    predictions = read_published_model(spark, str(tmp_path)).transform(
        load_packed_archive(spark, awkward_dir).matches()
    )
    assert_same_rows(
        predictions.select("team", "cluster"), clusters.select("team", "cluster")
    )
    assert ClusteringEvaluator(predictionCol="cluster").evaluate(
        predictions
    ) == pytest.approx(clusters.first().silhouette)
    assert (
        read_published(spark, str(tmp_path), "set_aside")
        .where("reason = 'missing_number'")
        .count()
        > 0
    )


def test_centres_report_matches_l1_clusters(spark, awkward_dir, tmp_path, capsys):
    clusters = teams.cluster_teams_l1(spark, awkward_dir).toPandas()
    assert_cluster_invariants(clusters)
    np.testing.assert_allclose(clusters[PROFILE_COLUMNS].sum(axis=1), 1)
    expected = [
        (
            cluster,
            name,
            members.centre.iloc[0][index],
            len(members),
            clusters[name].mean(),
            clusters.silhouette[0],
        )
        for cluster, members in clusters.groupby("cluster")
        for index, name in enumerate(PROFILE_COLUMNS)
    ]
    assert_same_rows(
        report_centres(spark, unpack_season_files(spark, awkward_dir), str(tmp_path)),
        expected,
    )
    assert (
        "on_target_against" in capsys.readouterr().out.partition("Cluster centres")[2]
    )


def test_sql_stage_matches_compute_team_totals(spark, awkward_dir):
    matches = load_table(spark, awkward_dir, "matches")
    assert_same_rows(
        build_team_totals_stage().transform(matches), compute_team_totals(matches)
    )


def test_single_pass_returns_totals_and_invalid_matches(spark, awkward_dir):
    matches = load_table(spark, awkward_dir, "matches")
    totals, invalid_matches = compute_totals_and_invalid_matches(matches)
    assert_same_rows(totals, compute_team_totals(matches))
    assert_same_rows(invalid_matches, get_invalid_matches(matches))


def test_clustering_is_independent_of_partitioning(spark):
    values = np.random.default_rng(1).integers(100, size=(200, 8)).tolist()
    totals = make_totals_table(spark, {f"T{i}": row for i, row in enumerate(values)})
    assert_same_rows(
        *(
            cluster_profiles(totals.repartition(num_partitions), "minmax")
            for num_partitions in (1, 7)
        )
    )


def test_three_distinct_profiles_yield_three_clusters_despite_duplicates(spark):
    totals = {f"T{i}": [1] * 8 for i in range(300)} | {
        "near": [2] + [1] * 7,
        None: [10**6] * 8,
    }
    assert_cluster_invariants(
        cluster_profiles(make_totals_table(spark, totals), "minmax").toPandas()
    )


def test_identical_profiles_form_one_cluster_with_null_silhouette(spark):
    clusters = cluster_profiles(
        make_totals_table(spark, {"A": [3] * 8, "B": [3] * 8}), "minmax"
    )
    assert_same_rows(
        clusters.select("games", "cluster", "silhouette"), [(0.5, 0, None)] * 2
    )


@pytest.mark.parametrize(
    ("scaling", "expected"), [("minmax", 0.5), ("l1", 0.0), ("unit_variance", 0.0)]
)
def test_scaling_handles_single_all_zero_profile(spark, scaling, expected):
    assert_same_rows(
        scale_profiles(make_totals_table(spark, {"A": [0] * 8}), scaling),
        [("A", *[expected] * 8)],
    )


def test_sweep_assigns_every_team_for_each_k(spark, awkward_dir):
    scaled = run_sql(
        f"FROM ({SCALED_TEAM_PROFILES}) WHERE scaling = 'minmax'", awkward_dir
    ).to_pandas()
    profiles = scaled[PROFILE_COLUMNS].to_numpy()
    sweep = (
        teams.cluster_count_sweep(spark, awkward_dir)
        .toPandas()
        .sort_values(["k", "cluster"])
    )
    assert set(sweep.k) == set(range(2, 9))
    for k, clusters in sweep.groupby("k"):
        distances = squared_distances(profiles, np.stack(clusters.centre))
        nearest = distances.argmin(axis=1)
        assert list(clusters.cluster) == list(range(k)) and list(
            clusters.teams
        ) == list(np.bincount(nearest))
        np.testing.assert_allclose(
            clusters.cost, np.bincount(nearest, distances.min(axis=1)), atol=1e-9
        )
        np.testing.assert_allclose(clusters.silhouette, silhouette(profiles, nearest))


def test_sweep_caps_k_at_distinct_profile_count(spark):
    totals = make_totals_table(spark, {f"T{i}": [i % 3] * 8 for i in range(9)})
    assert_same_rows(
        sweep_cluster_counts(totals).groupBy("k").count(), [(2, 2), (3, 3)]
    )


def test_leagues_are_clustered_independently_regardless_of_size(
    spark, tiny_dir, monkeypatch
):
    matches = load_table(spark, tiny_dir, "matches")
    seasons = load_table(spark, tiny_dir, "seasons")
    clusters = teams.cluster_teams_per_league(spark, tiny_dir)
    clusters_by_league = dict(list(clusters.toPandas().groupby("league")))
    for league_pdf in clusters_by_league.values():
        assert_cluster_invariants(league_pdf)
        assert (league_pdf.points.min(), league_pdf.points.max()) == (0, 1)
    monkeypatch.setattr(iterative, "TASK_ROWS", 8)
    is_largest_league = col("league") == max(
        clusters_by_league, key=lambda league: len(clusters_by_league[league])
    )
    assert_same_rows(
        cluster_per_league(matches, seasons.where(is_largest_league)),
        clusters.where(is_largest_league),
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ({"A": 1}, [("A", 0, None)]),
        ({"A": 1, None: 1}, [(None, 0, 0.0), ("A", 1, 0.0)]),
        (
            dict.fromkeys("aBÉZ", 1),
            [("B", 0, 0.0), ("Z", 0, 0.0), ("a", 1, 0.0), ("É", 2, 0.0)],
        ),
    ],
)
def test_tier_silhouettes_with_few_teams(spark, points, expected):
    totals = make_totals_table(
        spark, {team: [value] * 8 for team, value in points.items()}
    )
    assert_same_rows(compute_tier_silhouettes(totals), expected)


def test_saved_tier_clusters_assign_new_teams_without_clipping(spark, tmp_path):
    fitted = TierClusters.fit(
        make_totals_table(spark, {"top": [20] * 8, "bottom": [10] * 8})
    )
    fitted.save(spark, str(tmp_path))
    loaded = TierClusters.load(spark, str(tmp_path))
    assert loaded == fitted
    new_teams = make_totals_table(spark, {"tied": [15] * 8, "below": [0] * 8})
    assert_same_rows(
        loaded.assign(new_teams), [("tied", 0, 2.0, False), ("below", 1, 8.0, True)]
    )
