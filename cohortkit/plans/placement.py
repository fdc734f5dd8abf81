"""Jobs that train the logistic placement model and evaluate it on held-out students."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.models.features import FeatureSpec
from cohortkit.models.logistic import LogisticLearner, LogisticSettings
from cohortkit.models.store import save_model_version
from cohortkit.models.trials import TrainEvalSplit, Trial
from cohortkit.operators import curves
from cohortkit.operators.cleaning import drop_incomplete_rows
from cohortkit.operators.columns import present_columns, require_columns
from cohortkit.operators.splits import train_test_split
from cohortkit.plans.students import (
    LABEL,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    RECORD,
    TEST,
    TRAIN,
    select_label_and_score,
    split_graduates,
)
from cohortkit.runtime import (
    cached,
    checkpoint_to_shared_dir,
    run_in_parallel,
    records_to_dataframe,
    collect_single_row,
)
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.spreading import spread
from cohortkit.sources.tables import load

LOGISTIC_LEARNER = LogisticLearner(MODEL_FEATURES, LABEL)
SCALING_METHODS = ("unscaled", "zscore", "minmax")

_BEST_CUTOFF_COLUMNS = ("threshold", "precision", "recall")


def logistic_placement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature encoder and logistic model together, and score the 20% test set."""
    graduates = split_graduates(spark, data_dir, stratified=True)
    scored = LOGISTIC_LEARNER.fit(spread(graduates.filter(TRAIN))).transform(
        graduates.filter(TEST)
    )
    return scored.select(RECORD, LABEL, "score", "prediction")


def holdout_classification_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report holdout accuracy, precision, recall, F1 and ROC AUC. Writes ``metrics.json``."""
    out = OutputFolder.for_job(spark, out_dir, "holdout_classification_report")
    trial, thresholds = _run_holdout_trial(spark, data_dir)
    metrics = {
        "n_train": trial.fitted.n,
        "n_test": trial.scored.n,
        "accuracy": trial.scored.accuracy,
        "precision": trial.scored.precision,
        "recall": trial.scored.recall,
        "f1": trial.scored.f1,
        "roc_auc": collect_single_row(curves.roc_summary(thresholds))["roc_auc"],
    }
    out.json("metrics", metrics)
    schema = """
        n_train bigint, n_test bigint, accuracy double, precision double, recall double, f1 double,
        roc_auc double
    """
    return records_to_dataframe(spark, [metrics], schema)


def holdout_roc_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the holdout confusion matrix, ROC AUC and the threshold that maximises Youden's J.

    Writes ``roc_curve`` and ``results.json``.
    """
    out = OutputFolder.for_job(spark, out_dir, "holdout_roc_report")
    trial, thresholds = _run_holdout_trial(spark, data_dir)
    with cached(thresholds):
        summary, _ = run_in_parallel(
            spark,
            lambda: collect_single_row(curves.roc_summary(thresholds)),
            lambda: out.table("roc_curve", curves.roc_curve(thresholds)),
        )
    results = {"n_test": trial.scored.n, **trial.scored._asdict(), **summary}
    out.json("results", results)
    schema = """
        n_test bigint, tn bigint, fp bigint, fn bigint, tp bigint,
        roc_auc double, youden_j double, threshold double, tpr double, fpr double
    """
    return records_to_dataframe(spark, [results], schema)


def holdout_precision_recall_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report holdout PR AUC, average precision and the threshold that maximises F1.

    Writes ``precision_recall_curve`` and ``results.json``.
    """
    out = OutputFolder.for_job(spark, out_dir, "holdout_precision_recall_report")
    _, thresholds = _run_holdout_trial(spark, data_dir)
    with cached(thresholds):
        summary = curves.precision_recall_summary(thresholds).selectExpr(
            "n AS n_test",
            "prevalence",
            "pr_auc",
            "average_precision",
            "best_f1",
            *_BEST_CUTOFF_COLUMNS
        )
        results, _ = run_in_parallel(
            spark,
            lambda: out.report("results", summary),
            lambda: out.table(
                "precision_recall_curve", curves.precision_recall_curve(thresholds)
            ),
        )
    return results


def compare_feature_scalers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the numeric-only model unscaled, z-scored and min-max scaled, and keep the best.

    Rows with missing values are dropped. Writes the selected ``model`` with its scaler,
    ``features.json`` and ``selection.json``.
    """
    out = OutputFolder.for_job(spark, out_dir, "compare_feature_scalers")
    graduates = load(spark, data_dir, "graduates")
    require_columns(graduates, [LABEL])
    features = FeatureSpec(present_columns(graduates, NUMERIC_FEATURES))
    split_df = train_test_split(
        drop_incomplete_rows(graduates, features.numeric), RECORD, stratify=LABEL
    )
    candidates = [LogisticSettings(scaling=scaling) for scaling in SCALING_METHODS]
    learner = LogisticLearner(features, LABEL)
    (trials,) = learner.try_out(
        spread(split_df), [TrainEvalSplit(TRAIN, TEST)], candidates
    )
    best_trial = max(trials, key=lambda trial: trial.scored.accuracy)
    comparison = [
        {
            "scaling": scaling,
            "n_train": trial.fitted.n,
            "n_test": trial.scored.n,
            "accuracy": trial.scored.accuracy,
            "is_selected": trial is best_trial,
        }
        for scaling, trial in zip(SCALING_METHODS, trials, strict=True)
    ]
    save_model_version(out, "model", best_trial.model)
    out.json("features", features.numeric)
    out.json(
        "selection",
        {"selected": best_trial.model.encoder.scaling, "candidates": comparison},
    )
    schema = "scaling string, n_train bigint, n_test bigint, accuracy double, is_selected boolean"
    return records_to_dataframe(spark, comparison, schema)


def _run_holdout_trial(spark: SparkSession, data_dir: str) -> tuple[Trial, DataFrame]:
    """Train and evaluate on the stratified split. Return the trial and test threshold table."""
    graduates = split_graduates(spark, data_dir, stratified=True)
    ((trial,),) = LOGISTIC_LEARNER.try_out(
        spread(graduates), [TrainEvalSplit(TRAIN, TEST)], [LogisticSettings()]
    )
    scores = checkpoint_to_shared_dir(
        select_label_and_score(trial.model.transform(graduates.filter(TEST)))
    )
    return trial, curves.threshold_table(scores)
