"""Segmentation of current students using clusters and PCA fitted on earlier cohorts."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from cohortkit.models.pca import fit_pca
from cohortkit.models.segmentation import Segmentation
from cohortkit.models.store import load_model, save_model_version
from cohortkit.operators.cleaning import drop_duplicate_rows, nullify_out_of_range
from cohortkit.plans.clustering import (
    sort_centres_by_cgpa,
    compare_init_methods,
    load_graduates_with_encoder,
)
from cohortkit.plans.students import STUDENT, VALID_RANGES
from cohortkit.runtime import run_in_parallel
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import load


def segment_current_students(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each distinct current record to a cluster and project it onto two principal components.

    Clusters and PCA are fitted on graduates only; the centres come from the best of 40 runs by inertia.
    Records are transformed by the saved ``model`` after out-of-range values are set to null. Also
    writes the unscaled rows with their clusters and coordinates to ``segmented``, and the variation
    between runs to ``starts.json`` and ``restarts.csv``.
    """
    out = OutputFolder.for_job(spark, out_dir, "segment_current_students")
    graduates, encoder = load_graduates_with_encoder(spark, data_dir)
    (runs, _), components = run_in_parallel(
        spark,
        lambda: compare_init_methods(out, graduates, encoder),
        lambda: fit_pca(graduates, encoder),
    )
    best_run = min(itertools.chain(*runs.values()), key=lambda run: run.inertia)
    segmentation = Segmentation.of(
        sort_centres_by_cgpa(best_run.centres).tolist(), components
    )
    model = load_model(spark, save_model_version(out, "model", segmentation))
    records = drop_duplicate_rows(load(spark, data_dir, "student_records"))
    segmented = out.table(
        "segmented", model.transform(nullify_out_of_range(records, VALID_RANGES))
    )
    return segmented.select(STUDENT, "cluster", "squared_distance", "pc1", "pc2")
