"""Jobs that train boosted trees for placement and test them against the logistic model.

All jobs fit on the 60% training split, score the 20% validation split and leave the 20% test split
unused.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.models.boosting import fit_boosted
from cohortkit.operators import paired
from cohortkit.operators.profiling import histogram
from cohortkit.operators.splits import three_way_split
from cohortkit.plans.placement import LOGISTIC_LEARNER
from cohortkit.plans.students import LABEL, MODEL_FEATURES, RECORD, TRAIN, VALIDATION
from cohortkit.runtime import run_in_parallel, settled
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.spreading import spread
from cohortkit.sources.tables import load

F1_DIFFERENCE_BINS = 30


def boosted_placement_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100 gradient-boosted trees of depth 3, and score the validation split."""
    train_df, validation_df = _load_train_validation(spark, data_dir)
    scored = fit_boosted(train_df, MODEL_FEATURES, LABEL, RECORD).transform(
        validation_df
    )
    return scored.select(RECORD, LABEL, "score", "prediction")


def mcnemar_logistic_vs_boosted(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the error rates of the logistic (A) and boosted (B) models with McNemar's test.

    Writes ``results.json``.
    """
    out = OutputFolder.for_job(spark, out_dir, "mcnemar_logistic_vs_boosted")
    return out.report(
        "results", paired.mcnemar(_count_joint_outcomes(spark, data_dir)).drop("cells")
    )


def bootstrap_logistic_vs_boosted(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a 95% paired bootstrap interval for the F1 difference (logistic minus boosted).

    Writes ``results.json`` and ``gap_histogram.csv``.
    """
    out = OutputFolder.for_job(spark, out_dir, "bootstrap_logistic_vs_boosted")
    bootstrap_results = settled(
        paired.paired_bootstrap(_count_joint_outcomes(spark, data_dir))
    )
    f1_differences = bootstrap_results.selectExpr("explode(gaps) AS gap")
    out.report(
        "gap_histogram", histogram(f1_differences, "gap", F1_DIFFERENCE_BINS), "csv"
    )
    return out.report("results", bootstrap_results.drop("gaps"))


def _load_train_validation(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    split_df = three_way_split(
        load(spark, data_dir, "graduates"), RECORD, stratify=LABEL
    )
    return spread(split_df.filter(TRAIN)), split_df.filter(VALIDATION)


def _count_joint_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df, validation_df = _load_train_validation(spark, data_dir)
    logistic_model, boosted_model = run_in_parallel(
        spark,
        lambda: LOGISTIC_LEARNER.fit(train_df),
        lambda: fit_boosted(train_df, MODEL_FEATURES, LABEL, RECORD),
    )
    logistic_predictions = (
        logistic_model.transform(validation_df)
        .drop("score")
        .withColumnRenamed("prediction", "logistic")
    )
    return paired.count_contingency_cells(
        boosted_model.transform(logistic_predictions), LABEL, "logistic", "prediction"
    )
