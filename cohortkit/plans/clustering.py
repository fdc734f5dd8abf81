"""Jobs that cluster all graduates by their numeric features, excluding outcome columns.

Each student has 21 features. Missing values are median-imputed, and every column is z-scored.
"""

import statistics
import time
from contextlib import AbstractContextManager
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortkit.models import kmeans
from cohortkit.models.features import FeatureEncoder, FeatureSpec
from cohortkit.models.kmeans import Clustering, KMeansModel, Points
from cohortkit.models.store import save_model_version
from cohortkit.operators.profiling import (
    FENCE_TOLERANCE,
    WHISKER_IQR_MULTIPLIER,
    group_means,
    pooled_moments,
)
from cohortkit.operators.silhouette import silhouette_by_group, silhouette_of_centres
from cohortkit.operators.splits import sample_rows
from cohortkit.plans.students import MEASURES, NUMERIC_FEATURES, RECORD, STUDENT
from cohortkit.runtime import run_in_parallel, records_to_dataframe, collect_single_row
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.spreading import spread
from cohortkit.sources.tables import load

NUM_CLUSTERS = 2
K_CANDIDATES = range(2, 11)
COMPARISON_RESTARTS = 20
SILHOUETTE_SAMPLE_SIZE = 5_000


def load_graduates_with_encoder(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureEncoder]:
    """Load all graduates and fit an encoder on them for imputation and scaling."""
    graduates = spread(load(spark, data_dir, "graduates"))
    return graduates, FeatureSpec(NUMERIC_FEATURES).fit(graduates)


def encode_features(graduates: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    return encoder.transform(graduates.selectExpr(RECORD, *NUMERIC_FEATURES))


def sort_centres_by_cgpa(centres: np.ndarray) -> np.ndarray:
    """Sort the centres so that cluster 0 has the lowest CGPA."""
    return kmeans.sort_centres(centres, NUMERIC_FEATURES.index("cgpa"))


def report_scaling(
    out: OutputFolder, graduates: DataFrame, encoder: FeatureEncoder
) -> int:
    """Write missing value counts and scaled moments to ``scaling.json``; return the row count."""
    scaled_moments = collect_single_row(
        pooled_moments(encode_features(graduates, encoder), NUMERIC_FEATURES)
    )
    _write_scaling_report(out, encoder, scaled_moments)
    return scaled_moments["n_cells"] // len(NUMERIC_FEATURES)


def kmeans_select_k(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit k-means for k from 2 to 10 and select k by silhouette score; the elbow is only reported.

    Writes ``scaling.json``, ``sweep.csv``, ``selection.json``, and the ``model`` and ``clustered``
    table for the selected k.
    """
    out = OutputFolder.for_job(spark, out_dir, "kmeans_select_k")
    graduates, encoder = load_graduates_with_encoder(spark, data_dir)
    with _cached_points(graduates, encoder) as points:
        fits, sample, _ = run_in_parallel(
            spark,
            lambda: kmeans.fit_kmeans(points, K_CANDIDATES),
            lambda: sample_rows(points.rows, RECORD, SILHOUETTE_SAMPLE_SIZE),
            lambda: _write_scaling_report(out, encoder, points.pooled_moments()),
        )
        centres = {k: sort_centres_by_cgpa(fit.centres) for k, fit in fits.items()}
        silhouettes = silhouette_of_centres(
            sample, NUMERIC_FEATURES, list(centres.values())
        )
    sweep = [
        {"k": k, "inertia": fits[k].inertia, "silhouette": silhouette}
        for k, silhouette in zip(K_CANDIDATES, silhouettes, strict=True)
    ]
    best_k = max(
        sweep, key=lambda row: -1 if row["silhouette"] is None else row["silhouette"]
    )["k"]
    elbow_k = kmeans.find_elbow({k: fit.inertia for k, fit in fits.items()})
    out.csv("sweep", sweep)
    out.json(
        "selection",
        {"best_k": best_k, "elbow_k": elbow_k, "features": NUMERIC_FEATURES},
    )
    _write_clusters(out, graduates, KMeansModel(encoder, centres[best_k].tolist()))
    result_rows = (
        row
        | {
            "centres": centres[k].tolist(),
            "is_best": k == best_k,
            "is_elbow": k == elbow_k,
        }
        for k, row in zip(K_CANDIDATES, sweep, strict=True)
    )
    schema = """
        k int, centres array<array<double>>, inertia double, silhouette double,
        is_best boolean, is_elbow boolean
    """
    return records_to_dataframe(spark, result_rows, schema)


def kmeans_assign_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each student to one of two clusters, using the best of ten initialisations.

    Writes the ``model`` and the ``clustered`` table of the original, unscaled rows.
    """
    out = OutputFolder.for_job(spark, out_dir, "kmeans_assign_clusters")
    clustered = _write_clusters(out, *_fit_two_clusters(spark, data_dir))
    return clustered.select(RECORD, STUDENT, "cluster", "squared_distance")


def cluster_outcome_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the two clusters in original units, including placement rate and mean salary."""
    graduates, model = _fit_two_clusters(spark, data_dir)
    feature_window = "OVER (PARTITION BY feature)"
    return group_means(model.transform(graduates), ["cluster"], MEASURES).selectExpr(
        "cluster",
        "feature",
        "size AS cluster_size",
        "n",
        "mean",
        f"sum(n) {feature_window} AS overall_n",
        f"try_divide(sum(n * mean) {feature_window}, sum(n) {feature_window}) AS overall_mean",
    )


def compare_init_methods(
    out: OutputFolder, graduates: DataFrame, encoder: FeatureEncoder
) -> tuple[dict[str, list[Clustering]], dict[str, dict[str, Any]]]:
    """Return twenty independent k-means runs and a summary for each initialisation method.

    Writes ``restarts.csv``, and the summaries (inertia moments, box plot statistics and fit time)
    to ``starts.json``. A method's runs share their passes over the data, so ``mean_fit_seconds``
    is ``joint_fit_seconds`` divided by 20, not the duration of a standalone run.
    """
    runs, summaries = {}, {}
    with _cached_points(graduates, encoder) as points:
        for init in ("spread", "random"):
            start_time = time.perf_counter()
            runs[init] = kmeans.kmeans_runs(
                points, [NUM_CLUSTERS], COMPARISON_RESTARTS, init
            )[NUM_CLUSTERS]
            seconds, inertias = time.perf_counter() - start_time, [
                run.inertia for run in runs[init]
            ]
            summaries[init] = {
                "joint_fit_seconds": seconds,
                "mean_fit_seconds": seconds / COMPARISON_RESTARTS,
                "mean_inertia": statistics.mean(inertias),
                "std_inertia": statistics.pstdev(inertias),
                "min_inertia": min(inertias),
                "max_inertia": max(inertias),
                "box": _compute_box_stats(inertias),
            }
    restarts = [
        {"init": init, "restart": restart, "inertia": run.inertia}
        for init, init_runs in runs.items()
        for restart, run in enumerate(init_runs)
    ]
    out.csv("restarts", restarts)
    out.json("starts", summaries)
    return runs, summaries


def kmeans_compare_starts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare ``spread`` and ``random`` initialisation over twenty independent runs each.

    Writes ``restarts.csv``, and each method's inertia statistics and fit time to ``starts.json``.
    """
    out = OutputFolder.for_job(spark, out_dir, "kmeans_compare_starts")
    runs, summaries = compare_init_methods(
        out, *load_graduates_with_encoder(spark, data_dir)
    )
    result_rows = (
        {"init": init, "restart": restart, "inertia": run.inertia, **summaries[init]}
        | {"centres": sort_centres_by_cgpa(run.centres).tolist()}
        for init, init_runs in runs.items()
        for restart, run in enumerate(init_runs)
    )
    schema = """
        init string, restart int, centres array<array<double>>, inertia double,
        mean_inertia double, std_inertia double, min_inertia double, max_inertia double
    """
    return records_to_dataframe(spark, result_rows, schema)


def kmeans_compare_minibatch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare mini-batch with full k-means by the inertia over all points.

    Writes ``methods.csv`` (inertia and fit time in seconds) and ``speed_up.json``.
    """
    out = OutputFolder.for_job(spark, out_dir, "kmeans_compare_minibatch")
    with _cached_points(*load_graduates_with_encoder(spark, data_dir)) as points:
        n_points = points.size
        full_start = time.perf_counter()
        full_fit = kmeans.fit_kmeans(points, [NUM_CLUSTERS])[NUM_CLUSTERS]
        minibatch_start = time.perf_counter()
        minibatch_fit = kmeans.fit_minibatch_kmeans(points, NUM_CLUSTERS)
        seconds = {
            "full": minibatch_start - full_start,
            "minibatch": time.perf_counter() - minibatch_start,
        }
    fits = {"full": full_fit, "minibatch": minibatch_fit}
    timings = [
        {"method": m, "inertia": fits[m].inertia, "seconds": seconds[m]} for m in fits
    ]
    out.csv("methods", timings)
    out.json("speed_up", {"speed_up": seconds["full"] / seconds["minibatch"]})
    result_rows = (
        {
            "method": method,
            "n": n_points,
            "centres": sort_centres_by_cgpa(fit.centres).tolist(),
            "inertia": fit.inertia,
            "gap_percent": 100
            * (fit.inertia - full_fit.inertia)
            / (full_fit.inertia or 1),
        }
        for method, fit in fits.items()
    )
    schema = """
        method string, n bigint, centres array<array<double>>, inertia double, gap_percent double
    """
    return records_to_dataframe(spark, result_rows, schema)


def silhouette_by_cgpa_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the CGPA tiers on a sample of 5,000 students."""
    graduates, encoder = load_graduates_with_encoder(spark, data_dir)
    features_with_tier = graduates.selectExpr(RECORD, "cgpa_tier", *NUMERIC_FEATURES)
    sample = sample_rows(
        features_with_tier.filter("cgpa_tier IS NOT NULL"),
        RECORD,
        SILHOUETTE_SAMPLE_SIZE,
    )
    return silhouette_by_group(encoder.transform(sample), NUMERIC_FEATURES, "cgpa_tier")


def _cached_points(
    graduates: DataFrame, encoder: FeatureEncoder
) -> AbstractContextManager[Points]:
    return kmeans.cached_points(
        encode_features(graduates, encoder), RECORD, NUMERIC_FEATURES
    )


def _compute_box_stats(values: list[float]) -> dict[str, Any]:
    q1, median, q3 = statistics.quantiles(values, method="inclusive")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
    inliers = [
        value for value in values if q1 - fence_offset <= value <= q3 + fence_offset
    ]
    return {
        "q1": q1,
        "median": median,
        "q3": q3,
        "low_whisker": min(q1, *inliers),
        "high_whisker": max(q3, *inliers),
        "outliers": sorted(value for value in values if value not in inliers),
    }


def _fit_two_clusters(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, KMeansModel]:
    graduates, encoder = load_graduates_with_encoder(spark, data_dir)
    with _cached_points(graduates, encoder) as points:
        best_fit = kmeans.fit_kmeans(points, [NUM_CLUSTERS])[NUM_CLUSTERS]
    return graduates, KMeansModel(
        encoder, sort_centres_by_cgpa(best_fit.centres).tolist()
    )


def _write_scaling_report(
    out: OutputFolder, encoder: FeatureEncoder, scaled_moments: dict[str, float]
) -> None:
    missing_counts = {feature.name: feature.missing for feature in encoder.numeric}
    out.json(
        "scaling", {"missing_values": missing_counts, "scaled_cells": scaled_moments}
    )


def _write_clusters(
    out: OutputFolder, graduates: DataFrame, model: KMeansModel
) -> DataFrame:
    save_model_version(out, "model", model)
    return out.table("clustered", model.transform(graduates))
