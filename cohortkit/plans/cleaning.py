"""Jobs that clean the raw export and report its data quality issues."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import cleaning
from cohortkit.operators.cleaning import COPY_COUNT, Cleaner
from cohortkit.plans.students import (
    MEASURES,
    OFTEN_MISSING_COLUMNS,
    STUDENT,
    VALID_RANGES,
)
from cohortkit.runtime import cached, run_in_parallel
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import load


@contextmanager
def fitted_cleaner(records: DataFrame) -> Iterator[tuple[Cleaner, DataFrame]]:
    """Yield a fitted cleaner and the deduplicated records with their counts, cached until exit."""
    with cached(cleaning.deduplicate_with_counts(records)) as deduplicated:
        yield Cleaner.fit(
            deduplicated, OFTEN_MISSING_COLUMNS, VALID_RANGES, MEASURES
        ), deduplicated


def clean_student_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate rows, set out-of-range values to null and impute numeric nulls with medians.

    Duplicates created by imputation are kept. Writes the table as ``cleaned`` (Parquet) and
    ``cleaned_csv``, and the missing and duplicate counts before and after to ``audit.csv``.
    """
    out = OutputFolder.for_job(spark, out_dir, "clean_student_records")
    with fitted_cleaner(load(spark, data_dir, "student_records")) as (
        cleaner,
        deduplicated,
    ):
        cleaned = cleaner.transform(deduplicated.drop(COPY_COUNT))
        saved_df, _, _ = run_in_parallel(
            spark,
            lambda: out.table("cleaned", cleaned),
            lambda: out.table("cleaned_csv", cleaned, "csv"),
            lambda: out.report("audit", cleaner.audit(deduplicated), "csv"),
        )
    return saved_df


def audit_record_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what cleaning finds and changes per numeric column, and the remaining duplicates."""
    with fitted_cleaner(load(spark, data_dir, "student_records")) as (
        cleaner,
        deduplicated,
    ):
        return cleaner.audit(deduplicated)


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List students with multiple rows, distinguishing exact duplicates from conflicting records."""
    records = load(spark, data_dir, "student_records")
    return cleaning.count_duplicates(records, by=[STUDENT]).filter("n_rows > 1")


def range_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the out-of-range values in each raw column with a range rule, in a single scan."""
    return cleaning.range_violations(
        load(spark, data_dir, "student_records"), VALID_RANGES
    )
