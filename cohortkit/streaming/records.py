"""Streaming jobs on raw student records."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.cleaning import (
    FINGERPRINT_COLUMNS,
    Cleaner,
    profile_value_quality,
    with_fingerprint,
)
from cohortkit.operators.columns import add_missing_summary_rows
from cohortkit.operators.quantiles import column_medians
from cohortkit.plans.serving import placement_model, score_records
from cohortkit.plans.students import MEASURES, NUMERIC_FEATURES, STUDENT, VALID_RANGES
from cohortkit.runtime import run_in_parallel
from cohortkit.sources import files
from cohortkit.sources.batch_tables import AppendTable
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.spreading import spread
from cohortkit.sources.tables import load, read_table_stream
from cohortkit.streaming.batches import (
    deduplicate_stream,
    process_available_batches,
    create_totals_table,
)


def stream_record_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track running counts of missing and out-of-range values, and the moments of valid values.

    Publishes the metrics to ``quality`` after each batch and returns the latest.
    """
    output = OutputFolder.for_job(spark, out_dir, "stream_record_quality")
    metrics_df = profile_value_quality(
        read_table_stream(spark, data_dir, "student_records"), MEASURES, VALID_RANGES
    )
    history_table = AppendTable(output.child("quality"), metrics_df.schema.toDDL())
    process_available_batches(
        metrics_df,
        output,
        lambda batch_df, batch_id: history_table.add(batch_id, batch_df),
        "complete",
    )
    return add_missing_summary_rows(history_table.read_last(), MEASURES)


def stream_clean_new_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming records, set out-of-range values to null and impute missing values.

    The ``medians`` are computed from the graduates table and saved before the first batch, so
    imputation is consistent across batches. Rows are appended to ``cleaned``.
    """
    output = OutputFolder.for_job(spark, out_dir, "stream_clean_new_records")

    def save_medians(path: str) -> None:
        medians = column_medians(
            spread(load(spark, data_dir, "graduates")), NUMERIC_FEATURES
        )
        files.write_json(spark, f"{path}/medians.json", medians)

    medians = files.read_json(
        spark, f"{output.publish_once('medians', save_medians)}/medians.json"
    )
    records_df = with_fingerprint(read_table_stream(spark, data_dir, "student_records"))
    features_df = _deduplicate_records(
        records_df.selectExpr(STUDENT, *NUMERIC_FEATURES, *FINGERPRINT_COLUMNS)
    )
    cleaned_df = Cleaner(
        prefill_values={}, rules=VALID_RANGES, fill_values=medians
    ).transform(features_df)
    cleaned_table = AppendTable(output.child("cleaned"), cleaned_df.schema.toDDL())
    process_available_batches(
        cleaned_df,
        output,
        lambda batch_df, batch_id: cleaned_table.add(batch_id, batch_df),
    )
    return cleaned_table.read()


def stream_score_with_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score new records with the saved ``model`` and track expected placement rate by batch year.

    Every distinct record's score is appended to ``scores``, even if its batch year is null.
    """
    output = OutputFolder.for_job(spark, out_dir, "stream_score_with_saved_model")
    records_df = read_table_stream(spark, data_dir, "student_records")
    scored_df = _deduplicate_records(
        score_records(records_df, placement_model(spark, data_dir, output))
    )
    scores_table = AppendTable(output.child("scores"), scored_df.schema.toDDL())
    year_totals = create_totals_table(
        output.child("year_totals"),
        ["batch_year"],
        "batch_year bigint, n bigint, score double, prediction bigint",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deltas_df = batch_df.filter("batch_year IS NOT NULL").selectExpr("*", "1L AS n")
        run_in_parallel(
            spark,
            lambda: scores_table.add(batch_id, batch_df),
            lambda: year_totals.merge(batch_id, deltas_df),
        )

    process_available_batches(scored_df, output, process_batch)
    return year_totals.read().selectExpr(
        "batch_year",
        "n",
        "score / n AS mean_score",
        "prediction / n AS predicted_share",
    )


def _deduplicate_records(fingerprinted_df: DataFrame) -> DataFrame:
    return deduplicate_stream(fingerprinted_df, [STUDENT, *FINGERPRINT_COLUMNS]).drop(
        *FINGERPRINT_COLUMNS
    )
