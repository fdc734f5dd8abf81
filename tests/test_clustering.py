import json
import shutil

import numpy as np
import pandas as pd
import pytest

from cohortkit.models import kmeans
from cohortkit.models.store import load_model
from cohortkit.operators.silhouette import silhouette_by_group
from cohortkit.plans import clustering, components, segments, splitting
from cohortkit.plans.students import NUMERIC_FEATURES, VALID_RANGES
from cohortkit.sources.outputs import OutputFolder
from tests import brute_force
from tests.brute_force import inertia, lloyd_step, squared_distances


@pytest.fixture(scope="module")
def students(messy_graduates):
    return messy_graduates.sort_values("record_id", ignore_index=True)


@pytest.fixture(scope="module")
def x(students):
    return brute_force.standardize_features(students)


def assert_converged(x, row):
    assert row.inertia == pytest.approx(inertia(x, row.centres))
    assert inertia(x, lloyd_step(x, row.centres)) > 0.999 * row.inertia


def test_kmeans_finds_small_distant_cluster(spark):
    df = spark.range(60_000).selectExpr(
        "id", "if(id < 5, 100, id % 2 * 2 - 1) + sin(id) / 10 AS a", "cos(id) / 10 AS b"
    )
    with kmeans.cached_points(df, "id", ["a", "b"]) as points:
        assert sorted(kmeans.fit_kmeans(points, [3])[3].sizes) == [5, 29_997, 29_998]


def test_kmeans_handles_fewer_distinct_points_than_clusters(spark):
    df = spark.range(9).selectExpr("id", "id % 2 * 0.1 AS a")
    with kmeans.cached_points(df, "id", ["a"]) as points:
        fit = kmeans.fit_kmeans(points, [4])[4]
    assert (sorted(fit.sizes), fit.inertia) == ([0, 0, 4, 5], pytest.approx(0))


def test_each_run_samples_independently_from_full_table(spark):
    with kmeans.cached_points(
        spark.range(100_000).selectExpr("id", "id AS a"), "id", ["a"]
    ) as points:
        rng = np.random.default_rng(0)
        batches = points.draw([1024] * 25, rng) + points.draw([1024] * 25, rng)
        (weighted_sample,) = points.draw([500], rng, away_from=[np.zeros((1, 1))])
    assert {len(np.unique(batch)) for batch in batches} == {1024}
    assert len(np.unique(batches)) == pytest.approx(
        100_000 * (1 - (1 - 0.01024) ** 50), rel=0.02
    )
    assert weighted_sample.mean() == pytest.approx(75_000, rel=0.05)


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with kmeans.cached_points(
        spark.range(999).selectExpr("id", "id AS a"), "id", ["a"]
    ) as points:
        with pytest.raises(RuntimeError, match="did not converge"):
            kmeans.kmeans_runs(points, [5], init="random")


def test_find_elbow_returns_end_or_centre_of_sharpest_bend():
    inertias = {2: 100, 3: 50, 4: 40, 5: 35, 6: 33}
    assert (kmeans.find_elbow(inertias), kmeans.find_elbow(inertias, centred=True)) == (
        4,
        3,
    )


def test_silhouette_handles_singletons_identical_points_and_single_group(table):
    df = table(
        "g string, x double", [("a", 0.1), ("a", 0.1), ("b", 0.1), ("c", 5), ("c", 7)]
    )
    means_df = silhouette_by_group(df, ["x"], "g").select("g", "silhouette")
    expected = {"a": 0, "b": 0, "c": (2.9 / 4.9 + 4.9 / 6.9) / 2}
    assert dict(means_df.collect()) == pytest.approx(expected)
    assert silhouette_by_group(df.limit(2), ["x"], "g").collect() == [
        ("a", 2, None, None)
    ]


def test_select_k_picks_highest_silhouette(spark, messy_dir, x, tmp_path):
    sweep = clustering.kmeans_select_k(spark, messy_dir, str(tmp_path)).collect()
    assert [len(row.centres) for row in sweep] == list(range(2, 11))
    for row in sweep:
        assert_converged(x, row)
        assert row.inertia < 1.03 * brute_force.best_inertia(x, row.k)
        clusters = squared_distances(x, row.centres).argmin(axis=1)
        assert row.silhouette == pytest.approx(
            brute_force.silhouettes(x, clusters).mean()
        )
    best = max(sweep, key=lambda row: row.silhouette)
    assert [row.k for row in sweep if row.is_best] == [best.k]
    assert json.loads((tmp_path / "selection.json").read_text())["best_k"] == best.k
    clustered_df = OutputFolder(spark, str(tmp_path)).read("clustered")
    assert clustered_df.select("cluster").distinct().count() == best.k


def test_cluster_profiles_match_assignments(spark, messy_dir, students, x, tmp_path):
    result = clustering.kmeans_assign_clusters(spark, messy_dir, str(tmp_path))
    assignments = result.orderBy("record_id").toPandas()
    centres = load_model(
        spark, OutputFolder(spark, str(tmp_path)).current("model")
    ).centres
    assert (
        centres[0][NUMERIC_FEATURES.index("cgpa")]
        < centres[1][NUMERIC_FEATURES.index("cgpa")]
    )
    assert list(assignments.cluster) == list(
        squared_distances(x, centres).argmin(axis=1)
    )
    best_inertia = brute_force.best_inertia(x, 2)
    assert assignments.squared_distance.sum() == pytest.approx(best_inertia, rel=1e-3)
    profiles = clustering.cluster_outcome_profiles(spark, messy_dir).collect()
    assert len(profiles) == 46
    for row in profiles:
        values = students[row.feature]
        cluster_values = values[assignments.cluster == row.cluster]
        expected = (
            len(cluster_values),
            cluster_values.count(),
            cluster_values.mean(),
            values.count(),
            values.mean(),
        )
        assert row[2:] == pytest.approx(expected)


def test_all_kmeans_restarts_converge(spark, messy_dir, x, tmp_path):
    runs = clustering.kmeans_compare_starts(spark, messy_dir, str(tmp_path)).collect()
    assert len(runs) == len(pd.read_csv(tmp_path / "restarts.csv")) == 40
    for run in runs:
        assert_converged(x, run)
        assert run.min_inertia <= run.mean_inertia <= run.max_inertia
    for init, summary in json.loads((tmp_path / "starts.json").read_text()).items():
        quartiles = np.percentile(
            [run.inertia for run in runs if run.init == init], [25, 50, 75]
        )
        reported = [summary["box"][name] for name in ("q1", "median", "q3")]
        assert reported == pytest.approx(quartiles, rel=1e-12)


def test_minibatch_inertia_is_close_to_full_batch(spark, data_dir, graduates, tmp_path):
    x = brute_force.standardize_features(graduates)
    full_batch, minibatch = clustering.kmeans_compare_minibatch(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert_converged(x, full_batch)
    assert minibatch.inertia == pytest.approx(inertia(x, minibatch.centres))
    assert full_batch.gap_percent == 0 and minibatch.gap_percent < 0.5
    assert (pd.read_csv(tmp_path / "methods.csv").seconds > 0).all()


def test_silhouette_by_cgpa_tier_matches_brute_force(spark, messy_dir, students, x):
    tiers = students.cgpa_tier.dropna()
    scores = pd.Series(
        brute_force.silhouettes(x[tiers.index], tiers.to_numpy()), tiers.index
    )
    result = clustering.silhouette_by_cgpa_tier(spark, messy_dir).collect()
    expected = scores.groupby(tiers).mean().to_dict()
    assert {row.cgpa_tier: row.silhouette for row in result} == pytest.approx(expected)
    assert result[0].overall_silhouette == pytest.approx(scores.mean())


def test_large_table_is_sampled_in_hash_order(spark, data_dir, graduates):
    shuffled = brute_force.shuffled(graduates, "sample")
    sample = splitting.sample_graduates(spark, data_dir).orderBy("position").toPandas()
    assert len(graduates) > 5000 and list(sample.record_id) == list(
        shuffled.record_id[:5000]
    )
    tiers = shuffled.cgpa_tier.dropna()[:5000]
    scores = brute_force.silhouettes(
        brute_force.standardize_features(graduates)[tiers.index], pd.factorize(tiers)[0]
    )
    result = clustering.silhouette_by_cgpa_tier(spark, data_dir).first()
    assert result.overall_silhouette == pytest.approx(scores.mean())


def test_segments_current_students_with_model_fitted_on_graduates(
    spark, messy_dir, students, tmp_path
):
    students = students.assign(is_anomaly=0)
    students.to_parquet(tmp_path / "graduates.parquet")
    shutil.copyfile(
        f"{messy_dir}/student_records.parquet", tmp_path / "student_records.parquet"
    )
    assignments = segments.segment_current_students(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).toPandas()

    records = (
        pd.read_parquet(tmp_path / "student_records.parquet")
        .drop_duplicates()
        .assign(is_anomaly=0)
    )
    for name, bounds in VALID_RANGES.items():
        records[name] = records[name].where(
            records[name].between(bounds.low, bounds.high)
        )
    x = brute_force.standardize_features(students)
    x_current = brute_force.z_scores(students, records, NUMERIC_FEATURES)
    model = load_model(spark, OutputFolder(spark, f"{tmp_path}/out").current("model"))
    restarts = pd.read_csv(tmp_path / "out" / "restarts.csv")
    assert inertia(x, model.centres) == pytest.approx(restarts.inertia.min())
    np.testing.assert_allclose(
        np.abs(model.directions), np.abs(np.linalg.svd(x, False).Vh[:2]), atol=1e-9
    )
    distances = squared_distances(x_current, model.centres)
    expected = np.column_stack(
        [
            distances.argmin(1),
            distances.min(1),
            x_current @ np.transpose(model.directions),
        ]
    )
    expected_sorted = expected[np.lexsort([expected[:, 1], records.student_id])]
    actual = assignments.sort_values(["student_id", "squared_distance"]).drop(
        columns="student_id"
    )
    np.testing.assert_allclose(actual, expected_sorted, atol=1e-8)


def test_pca_explained_variance_matches_svd(spark, messy_dir, x):
    variance_ratios = np.linalg.svdvals(x) ** 2 / np.sum(x**2)
    spectrum = components.pca_variance_spectrum(spark, messy_dir).toPandas()
    assert list(spectrum.explained_ratio) == pytest.approx(variance_ratios, rel=1e-9)
    assert (
        spectrum.components_90[0]
        == np.searchsorted(np.cumsum(variance_ratios), 0.9) + 1
    )


def test_pca_projections_have_deterministic_signs(spark, messy_dir, x, tmp_path):
    directions = np.linalg.svd(x, full_matrices=False).Vh[:10]
    directions *= np.sign([row[np.abs(row).argmax()] for row in directions])[:, None]
    result = components.pca_project_graduates(spark, messy_dir, str(tmp_path))
    projected = result.orderBy("record_id").toPandas().iloc[:, 2:]
    np.testing.assert_allclose(projected, x @ directions.T, atol=1e-9)
    out = OutputFolder(spark, str(tmp_path))
    saved_model = load_model(spark, out.current("model"))
    np.testing.assert_allclose(saved_model.directions[:10], directions, atol=1e-9)
    projection_2d_df = out.read("projection_2d", "csv").orderBy("record_id")
    np.testing.assert_allclose(
        projection_2d_df.toPandas().iloc[:, 2:], projected.iloc[:, :2], atol=5e-7
    )
