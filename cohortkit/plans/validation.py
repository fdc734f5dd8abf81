"""Jobs that cross-validate, tune and diagnose the logistic placement model."""

import statistics

from pyspark.sql import DataFrame, SparkSession

from cohortkit.models import selection
from cohortkit.models.logistic import LogisticSettings
from cohortkit.models.selection import accuracy, f1
from cohortkit.models.store import save_model_version
from cohortkit.models.trials import TrainEvalSplit
from cohortkit.operators.splits import assign_folds, three_way_split
from cohortkit.plans.placement import LOGISTIC_LEARNER
from cohortkit.plans.splitting import NUM_FOLDS, write_manifest
from cohortkit.plans.students import LABEL, RECORD, TEST, load_training_folds
from cohortkit.runtime import run_in_parallel, records_to_dataframe
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import load

SEARCH_FOLDS = 3
DEFAULT_PENALTY = LogisticSettings(c=1.0)
PENALTY_GRID = [LogisticSettings(c) for c in (0.01, 0.1, 1.0, 10.0)]
VALIDATION_CURVE_PENALTIES = [
    LogisticSettings(c) for c in (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
]
LEARNING_CURVE_FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)

_CURVE_SCHEMA = "train_mean double, train_std double, cv_mean double, cv_std double"


def cross_validate_placement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hold out a test set, cross-validate on five shuffled folds, then refit and score the test set.

    Writes the 60/20/20 ``split_manifest`` and ``results.json``. The folds cover the combined train
    and validation splits.
    """
    out = OutputFolder.for_job(spark, out_dir, "cross_validate_placement")
    split_df = three_way_split(
        load(spark, data_dir, "graduates"), RECORD, stratify=LABEL
    )
    folds_df = assign_folds(split_df.filter(f"NOT {TEST}"), RECORD, NUM_FOLDS)
    combined_df = folds_df.unionByName(split_df.filter(TEST), allowMissingColumns=True)
    splits = [*selection.fold_divisions(NUM_FOLDS), TrainEvalSplit(f"NOT {TEST}", TEST)]
    results, split_sizes = run_in_parallel(
        spark,
        lambda: LOGISTIC_LEARNER.try_out(combined_df, splits, [DEFAULT_PENALTY]),
        lambda: dict(write_manifest(out, split_df).groupBy("split").count().take(3)),
    )
    trials = [trial for (trial,) in results]
    summary = selection.Validation(DEFAULT_PENALTY, trials[:NUM_FOLDS]).summary(
        accuracy
    )
    names = [*(f"fold_{fold}" for fold in range(1, NUM_FOLDS + 1)), "test"]
    evaluations = [
        {
            "evaluation": name,
            "n_fit": trial.fitted.n,
            "n_scored": trial.scored.n,
            "accuracy": trial.scored.accuracy,
        }
        for name, trial in zip(names, trials, strict=True)
    ]
    out.json(
        "results", {"split_sizes": split_sizes, "evaluations": evaluations, **summary}
    )
    schema = """
        evaluation string, n_fit bigint, n_scored bigint, accuracy double,
        cv_mean double, cv_std double
    """
    return records_to_dataframe(
        spark, (evaluation | summary for evaluation in evaluations), schema
    )


def stratified_cross_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run stratified five-fold cross-validation, and report accuracy and class balance per fold.

    Writes ``results.json``.
    """
    out = OutputFolder.for_job(spark, out_dir, "stratified_cross_validation")
    folds_df = load_training_folds(spark, data_dir, NUM_FOLDS)
    (cv_result,) = selection.cross_validate(
        LOGISTIC_LEARNER, folds_df, NUM_FOLDS, [DEFAULT_PENALTY]
    )
    confusion_counts = [trial.scored for trial in cv_result.trials]
    summary = cv_result.summary(accuracy)
    summary["overall_share"] = sum(c.positives for c in confusion_counts) / sum(
        c.n for c in confusion_counts
    )
    fold_metrics = [
        {
            "fold": fold,
            "n": counts.n,
            "positives": counts.positives,
            "positive_share": counts.positives / counts.n if counts.n else None,
            "accuracy": counts.accuracy,
        }
        for fold, counts in enumerate(confusion_counts, start=1)
    ]
    out.json("results", {"folds": fold_metrics, **summary})
    schema = """
        fold int, n bigint, positives bigint, positive_share double, overall_share double,
        accuracy double, cv_mean double, cv_std double
    """
    return records_to_dataframe(
        spark, (fold | summary for fold in fold_metrics), schema
    )


def logistic_grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the penalty by mean three-fold F1. Writes the refitted ``model`` and ``best.json``.

    Every candidate is also fitted on all training rows in the same passes, which is cheaper than
    refitting the best candidate afterwards.
    """
    out = OutputFolder.for_job(spark, out_dir, "logistic_grid_search")
    folds_df = load_training_folds(spark, data_dir, SEARCH_FOLDS)
    splits = [*selection.fold_divisions(SEARCH_FOLDS), TrainEvalSplit("true")]
    *trials_by_fold, refits = LOGISTIC_LEARNER.try_out(folds_df, splits, PENALTY_GRID)
    cv_results = selection.by_candidate(PENALTY_GRID, trials_by_fold)
    best = selection.best_of(cv_results, f1)
    save_model_version(out, "model", refits[cv_results.index(best)].model)
    out.json("best", {"c": best.candidate.c, "mean_f1": best.mean(f1)})
    candidates = (
        {
            "candidate": candidate_id,
            "c": cv_result.candidate.c,
            **{
                f"f1_fold{fold}": score
                for fold, score in enumerate(cv_result.scores(f1), 1)
            },
            "mean_f1": cv_result.mean(f1),
            "is_best": cv_result is best,
        }
        for candidate_id, cv_result in enumerate(cv_results, start=1)
    )
    schema = """
        candidate int, c double, f1_fold1 double, f1_fold2 double, f1_fold3 double,
        mean_f1 double, is_best boolean
    """
    return records_to_dataframe(spark, candidates, schema)


def nested_cross_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the tuned model's F1 without selection bias, using a grid search per outer fold.

    Writes ``results.json``.
    """
    out = OutputFolder.for_job(spark, out_dir, "nested_cross_validation")
    graduates = load(spark, data_dir, "graduates").select(
        RECORD, LABEL, *LOGISTIC_LEARNER.features.columns
    )
    folds_df = assign_folds(graduates, RECORD, NUM_FOLDS, stratify=LABEL)
    outer_folds = selection.nested_cross_validate(
        LOGISTIC_LEARNER, folds_df, RECORD, LABEL, PENALTY_GRID, NUM_FOLDS, SEARCH_FOLDS
    )
    scores = [outer.outcome.f1 for outer in outer_folds]
    mean = statistics.fmean(scores)
    std = statistics.pstdev(scores)
    out.json(
        "results", {"outer_f1": scores, "mean": mean, "std": std, "two_std": 2 * std}
    )
    candidates = (
        {
            "outer_fold": fold,
            "candidate": candidate_id,
            "c": cv_result.candidate.c,
            "n_outer": outer.outcome.n,
            "inner_f1": cv_result.mean(f1),
            "is_best": cv_result is outer.best,
            "outer_f1": outer.outcome.f1 if cv_result is outer.best else None,
        }
        for fold, outer in enumerate(outer_folds, start=1)
        for candidate_id, cv_result in enumerate(outer.inner, start=1)
    )
    schema = """
        outer_fold int, candidate int, c double, n_outer bigint, inner_f1 double, is_best boolean,
        outer_f1 double
    """
    return records_to_dataframe(spark, candidates, schema)


def placement_learning_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report accuracy at five training sizes to show if more data helps. Writes ``curve.json``."""
    out = OutputFolder.for_job(spark, out_dir, "placement_learning_curve")
    folds_df = load_training_folds(spark, data_dir, NUM_FOLDS)
    steps = selection.learning_curve(
        LOGISTIC_LEARNER,
        folds_df,
        RECORD,
        NUM_FOLDS,
        DEFAULT_PENALTY,
        LEARNING_CURVE_FRACTIONS,
    )
    curve = [
        {"step": step, "n_fit": train_size, **cv_result.summary(accuracy)}
        for step, (train_size, cv_result) in enumerate(steps, start=1)
    ]
    out.json("curve", curve)
    return records_to_dataframe(
        spark, curve, f"step int, n_fit bigint, {_CURVE_SCHEMA}"
    )


def placement_validation_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report accuracy at six penalties to show under- and overfitting. Writes ``curve.json``."""
    out = OutputFolder.for_job(spark, out_dir, "placement_validation_curve")
    folds_df = load_training_folds(spark, data_dir, NUM_FOLDS)
    cv_results = selection.cross_validate(
        LOGISTIC_LEARNER,
        folds_df,
        NUM_FOLDS,
        VALIDATION_CURVE_PENALTIES,
        score_fitted=True,
    )
    curve = [
        {
            "candidate": candidate_id,
            "c": cv_result.candidate.c,
            **cv_result.summary(accuracy),
        }
        for candidate_id, cv_result in enumerate(cv_results, start=1)
    ]
    out.json("curve", curve)
    return records_to_dataframe(
        spark, curve, f"candidate int, c double, {_CURVE_SCHEMA}"
    )
