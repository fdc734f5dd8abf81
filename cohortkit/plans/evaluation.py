"""Jobs that evaluate the logged predictions of external models."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import calibration, curves, metrics, paired
from cohortkit.operators.cleaning import drop_incomplete_rows
from cohortkit.operators.profiling import histogram
from cohortkit.operators.splits import assign_folds
from cohortkit.plans.students import STUDENT
from cohortkit.runtime import checkpoint_to_shared_dir
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import load

MODEL = "model_name"
RESIDUAL_BINS = 40


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep rows with a binary label and a score in [0, 1], renaming ``true_label`` to ``label``."""
    valid_scores = score_log.filter(
        "true_label IN (0, 1) AND score >= 0 AND score <= 1"
    )
    return valid_scores.withColumnRenamed("true_label", "label")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each salary model's MAE, MSE, RMSE and R2."""
    return metrics.regression_metrics(_load_estimates(spark, data_dir), [MODEL])


def residual_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a 40-bin residual histogram per salary model. Writes the ``residuals`` table."""
    out = OutputFolder.for_job(spark, out_dir, "residual_histogram")
    residuals = out.table(
        "residuals", metrics.residuals(_load_estimates(spark, data_dir))
    )
    return histogram(residuals, "residual", RESIDUAL_BINS, [MODEL])


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion counts, accuracy, precision, recall and F1 at threshold 0.5."""
    return metrics.classification_metrics(
        _load_deduplicated_scores(spark, data_dir), [MODEL]
    )


def confusion_matrix_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix in long format (four rows), for use in a heat map."""
    return metrics.confusion_matrix(_load_deduplicated_scores(spark, data_dir), [MODEL])


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant intermediate points."""
    return curves.roc_curve(_build_threshold_table(spark, data_dir), [MODEL])


def roc_auc_and_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC and the threshold that best separates the classes."""
    return curves.roc_summary(_build_threshold_table(spark, data_dir), [MODEL])


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at every possible threshold."""
    return curves.precision_recall_curve(
        _build_threshold_table(spark, data_dir), [MODEL]
    )


def precision_recall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision-recall AUC metrics and the threshold with the highest F1."""
    return curves.precision_recall_summary(
        _build_threshold_table(spark, data_dir), [MODEL]
    )


def approx_ranking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC and average precision without sorting its scores."""
    return curves.approx_areas(_load_deduplicated_scores(spark, data_dir), [MODEL])


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Brier score and log loss."""
    return metrics.probability_losses(
        _load_deduplicated_scores(spark, data_dir), [MODEL]
    )


def reliability_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean probability with the observed placement rate, in ten bins."""
    return metrics.reliability_curve(
        _load_deduplicated_scores(spark, data_dir), [MODEL]
    ).drop("positives")


def college_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model per college to find where it underperforms."""
    group_columns = [MODEL, "college_id"]
    scores = _load_deduplicated_scores(spark, data_dir, "college_id").filter(
        "college_id IS NOT NULL"
    )
    thresholds = curves.threshold_table(
        scores, group_columns, sketched=_load_score_log(spark, data_dir)
    )
    return curves.group_quality(thresholds, group_columns)


def platt_fit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling to map each model's scores to calibrated probabilities."""
    return calibration.fit_sigmoids(_load_deduplicated_scores(spark, data_dir), [MODEL])


def isotonic_fit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit isotonic regression to map each model's scores to calibrated probabilities."""
    return calibration.fit_isotonic(_load_deduplicated_scores(spark, data_dir), [MODEL])


def compare_score_calibrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether Platt or isotonic calibration improves each model's scores on held-out rows."""
    scores = _load_deduplicated_scores(spark, data_dir)
    scores_with_folds = assign_folds(
        scores, STUDENT, 2, stratify="label", by=[MODEL], output="half"
    )
    calibrated = calibration.cross_calibrate(
        checkpoint_to_shared_dir(scores_with_folds.drop(STUDENT)), [MODEL]
    )
    variants = calibration.stack_variants(calibrated, ["platt", "isotonic"], [MODEL])
    return calibration.compare_variants(variants, [MODEL])


def mcnemar_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model pair's error rates with McNemar's test, on students scored by both."""
    return paired.mcnemar(_count_pair_cells(spark, data_dir)).drop(
        "cells", "accuracy_a", "accuracy_b"
    )


def bootstrap_model_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% paired bootstrap interval for the F1 difference of each model pair."""
    return paired.paired_bootstrap(_count_pair_cells(spark, data_dir)).drop(
        "cells", "gaps"
    )


def _load_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_scores(load(spark, data_dir, "model_scores"))


def _load_deduplicated_scores(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load the valid scores for each model and student, dropping duplicate rows."""
    return (
        _load_score_log(spark, data_dir)
        .selectExpr(MODEL, STUDENT, "label", "score", *extra_columns)
        .distinct()
    )


def _build_threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_table(
        _load_deduplicated_scores(spark, data_dir),
        [MODEL],
        sketched=_load_score_log(spark, data_dir),
    )


def _count_pair_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return paired.count_model_pair_cells(
        _load_score_log(spark, data_dir), STUDENT, MODEL
    )


def _load_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    estimates = load(spark, data_dir, "salary_estimates").selectExpr(
        STUDENT, MODEL, "actual_salary AS actual", "estimated_salary AS estimate"
    )
    return drop_incomplete_rows(estimates, ["actual", "estimate"]).distinct()
