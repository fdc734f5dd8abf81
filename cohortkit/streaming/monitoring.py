"""Streaming job that monitors model performance from logged scores."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.expressions import aliased_columns
from cohortkit.operators.metrics import CONFUSION_COUNTS, SQUARED_ERROR
from cohortkit.plans.evaluation import MODEL, filter_valid_scores
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import read_table_stream
from cohortkit.streaming.batches import (
    deduplicate_stream,
    process_available_batches,
    create_totals_table,
)

_WEEK_KEYS = [MODEL, "week_start"]
_WEEK_SCHEMA = """
    model_name string, week_start date,
    tn bigint, fp bigint, fn bigint, tp bigint, squared_error double
"""


def stream_model_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each model's weekly confusion matrix, accuracy and Brier score.

    Weeks start on Monday and are never finalized: a late score updates its week in ``weekly_totals``.
    """
    output = OutputFolder.for_job(spark, out_dir, "stream_model_monitor")
    weekly_totals = create_totals_table(
        output.child("weekly_totals"), _WEEK_KEYS, _WEEK_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = aliased_columns(
            **CONFUSION_COUNTS, squared_error=f"sum({SQUARED_ERROR})"
        )
        weekly_totals.merge(batch_id, batch_df.groupBy(*_WEEK_KEYS).agg(*agg_exprs))

    week_start_expr = "date_sub(date(scored_at), weekday(scored_at))"
    scores_df = filter_valid_scores(
        read_table_stream(spark, data_dir, "model_scores")
    ).selectExpr(
        MODEL, "student_id", f"{week_start_expr} AS week_start", "label", "score"
    )
    process_available_batches(
        deduplicate_stream(scores_df, [MODEL, "student_id"]), output, process_batch
    )
    return weekly_totals.read().selectExpr(
        "* EXCEPT (squared_error)",
        "(tp + tn) / (tn + fp + fn + tp) AS accuracy",
        "squared_error / (tn + fp + fn + tp) AS brier",
    )
