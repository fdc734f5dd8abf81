"""Restartable end-to-end pipeline from the raw export to an evaluated classifier."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cohortkit.models.features import FeatureSpec
from cohortkit.models.logistic import LogisticLearner
from cohortkit.models.store import load_or_fit_model
from cohortkit.models.trials import Model
from cohortkit.operators.cleaning import COPY_COUNT
from cohortkit.operators.columns import require_columns
from cohortkit.operators.curves import roc_summary, threshold_table
from cohortkit.operators.metrics import classification_metrics
from cohortkit.operators.splits import train_test_split
from cohortkit.plans.cleaning import fitted_cleaner
from cohortkit.plans.students import (
    LABEL,
    MEASURES,
    NUMERIC_FEATURES,
    STUDENT,
    TEST,
    TRAIN,
    select_label_and_score,
)
from cohortkit.runtime import (
    cached,
    run_in_parallel,
    records_to_dataframe,
    collect_single_row,
)
from cohortkit.sources import files
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import load

STUDY_LEARNER = LogisticLearner(FeatureSpec(NUMERIC_FEATURES), LABEL)

_RESULT_SCHEMA = """
    raw_rows bigint, clean_rows bigint, n_train bigint, n_test bigint,
    accuracy double, f1 double, roc_auc double
"""


def run_study_from_raw(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, split, scale, train and evaluate, holding out 20% of the students.

    The stages are ``cleaned``, ``examples``, ``split_manifest``, ``model`` (with its scaler) and
    ``metrics``. Each reads only the published outputs of earlier stages. A rerun with the same
    ``out_dir`` skips completed stages and restarts interrupted ones.
    """
    raw = load(spark, data_dir, "student_records")
    require_columns(raw, [STUDENT, *MEASURES])
    if raw.isEmpty():
        raise ValueError("There are no student records to study")
    out = OutputFolder.for_job(spark, out_dir, "run_study_from_raw")

    def run_stage(
        name: str, write: Callable[[DataFrame, str], None], source: DataFrame
    ) -> DataFrame:
        return files.read_table(
            spark, out.publish_once(name, lambda path: write(source, path))
        )

    examples = run_stage(
        "examples", _write_examples, run_stage("cleaned", _write_cleaned, raw)
    )
    model, _ = run_in_parallel(
        spark,
        lambda: load_or_fit_model(
            out, "model", lambda: STUDY_LEARNER.fit(examples.filter(TRAIN))
        ),
        lambda: run_stage("split_manifest", _write_manifest, examples),
    )
    metrics_dir = out.publish_once(
        "metrics",
        lambda path: files.write_json(
            spark, f"{path}/metrics.json", _evaluate(raw, examples, model)
        ),
    )
    return records_to_dataframe(
        spark, [files.read_json(spark, f"{metrics_dir}/metrics.json")], _RESULT_SCHEMA
    )


def _write_cleaned(raw: DataFrame, path: str) -> None:
    with fitted_cleaner(raw) as (cleaner, rows_with_counts):
        files.write_table(cleaner.transform(rows_with_counts.drop(COPY_COUNT)), path)


def _write_examples(cleaned: DataFrame, path: str) -> None:
    """Write the examples, split by student ID to prevent leakage between train and test."""
    examples = cleaned.selectExpr(STUDENT, *NUMERIC_FEATURES, LABEL)
    files.write_table(
        train_test_split(examples, STUDENT, repeated_keys=True),
        path,
        partition_by=["split"],
    )


def _write_manifest(examples: DataFrame, path: str) -> None:
    files.write_table(examples.select(STUDENT, "split").distinct(), path)


def _evaluate(raw: DataFrame, examples: DataFrame, model: Model) -> dict[str, Any]:
    with cached(
        select_label_and_score(model.transform(examples.filter(TEST)))
    ) as scores:
        raw_count, clean_count, metrics, roc_metrics = run_in_parallel(
            raw.sparkSession,
            raw.count,
            examples.count,
            lambda: collect_single_row(classification_metrics(scores)),
            lambda: collect_single_row(roc_summary(threshold_table(scores))),
        )
    return {
        "raw_rows": raw_count,
        "clean_rows": clean_count,
        "n_train": clean_count - metrics["n"],
        "n_test": metrics["n"],
        "accuracy": metrics["accuracy"],
        "f1": metrics["f1"],
        "roc_auc": roc_metrics["roc_auc"],
    }
