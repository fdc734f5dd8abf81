"""Streaming job that scores submitted form requests."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.forms import find_field_errors
from cohortkit.plans.forms import FIELDS, select_response_columns, score_valid_requests
from cohortkit.runtime import run_in_parallel
from cohortkit.sources.batch_tables import AppendTable
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import read_table_stream
from cohortkit.streaming.batches import (
    deduplicate_stream,
    process_available_batches,
    create_totals_table,
)

SCORE_SCHEMA = """
    request_id bigint, placed boolean, prob_placed int, prob_not_placed int, salary double
"""
VALIDATION_ERROR_SCHEMA = (
    "request_id bigint, field string, reason string, raw_value string"
)


def stream_score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each request once, regardless of late or duplicate arrivals, and return daily totals.

    Responses are appended to ``scores`` and validation errors to ``rejected``.
    """
    output = OutputFolder.for_job(spark, out_dir, "stream_score_requests")
    scores_table = AppendTable(output.child("scores"), SCORE_SCHEMA)
    rejected_table = AppendTable(output.child("rejected"), VALIDATION_ERROR_SCHEMA)
    totals_table = create_totals_table(
        output.child("daily_totals"),
        ["day"],
        "day date, n_requests bigint, n_valid bigint, n_placed bigint, chance bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_valid_requests(batch_df)
        increments_df = batch_df.selectExpr("day", "1L AS n_requests").unionByName(
            scored_df.selectExpr(
                "day", "1L AS n_valid", "bigint(verdict) AS n_placed", "chance"
            ),
            allowMissingColumns=True,
        )
        run_in_parallel(
            spark,
            lambda: scores_table.add(batch_id, select_response_columns(scored_df)),
            lambda: rejected_table.add(
                batch_id, find_field_errors(batch_df, FIELDS, ["request_id"])
            ),
            lambda: totals_table.merge(batch_id, increments_df),
        )

    requests_df = read_table_stream(spark, data_dir, "form_requests").selectExpr(
        "request_id", "date(submitted_at) AS day", *(field.name for field in FIELDS)
    )
    process_available_batches(
        deduplicate_stream(requests_df, ["request_id"]), output, process_batch
    )
    return totals_table.read().selectExpr(
        "day",
        "n_requests",
        "n_requests - coalesce(n_valid, 0) AS n_rejected",
        "coalesce(n_placed, 0) AS n_placed",
        "try_divide(chance, n_valid) AS mean_prob_placed",
    )
