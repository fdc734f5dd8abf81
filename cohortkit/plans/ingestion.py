"""Jobs that ingest the CSV files uploaded by colleges.

``data_dir`` holds either the table ``upload_lines`` or the CSV files themselves.
"""

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.expressions import aliased_columns
from cohortkit.operators import uploads
from cohortkit.operators.cleaning import nullify_out_of_range, range_violations
from cohortkit.operators.columns import present_columns
from cohortkit.operators.splits import shuffled_ranks
from cohortkit.plans.students import (
    CATEGORIES,
    LABEL,
    MEASURES,
    RECORD,
    SALARY,
    STUDENT,
    VALID_RANGES,
)
from cohortkit.runtime import cached, collect_bounded, run_in_parallel
from cohortkit.sources import files
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import (
    SCHEMAS,
    cast_to_schema,
    load,
    table_path,
    count_cast_failures,
)
from cohortkit.sources.upload_files import read_upload_folder

STUDENT_UPLOAD = uploads.UploadFormat(
    columns={
        STUDENT: "bigint",
        **dict.fromkeys(CATEGORIES, "string"),
        **dict.fromkeys(MEASURES, "double"),
    },
    required=(STUDENT, "cgpa", LABEL, SALARY),
    key=STUDENT,
)


def ingest_student_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse all uploads into one typed student table, quarantining invalid files and lines.

    Writes ``students``, plus ``rejected_files`` and ``rejected_lines`` with rejection reasons. Range
    validation is left to the cleaning step.
    """
    out = OutputFolder.for_job(spark, out_dir, "ingest_student_csv")
    return _ingest(_read_upload_lines(spark, data_dir), STUDENT_UPLOAD, out)


def build_modelling_file(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the input tables for downstream jobs from uploads, and return ``graduates``.

    The current version of ``tables`` can be used as a ``data_dir``. ``student_records`` holds all
    accepted lines. ``graduates`` holds the deduplicated rows with a known outcome, with record IDs
    assigned and out-of-range values set to null; each model imputes nulls from its own training rows.
    A student's college is the one that uploaded their file, if known. ``blanked.json`` counts the
    values that failed to cast to their column's type, and the graduates' out-of-range values.
    """
    out = OutputFolder.for_job(spark, out_dir, "build_modelling_file")
    lines = _read_upload_lines(spark, data_dir)
    college_columns = present_columns(lines, ["college_id"])
    upload_format = dataclasses.replace(
        STUDENT_UPLOAD, other_headings={"branch": "stream"}, carried=college_columns
    )
    students = _ingest(lines, upload_format, out)
    examples = (
        students.filter(f"{LABEL} IN (0, 1) AND {SALARY} IS NOT NULL")
        .groupBy(*college_columns, *upload_format.columns)
        .agg(*aliased_columns(line="min(upload_id || ':' || line_no)"))
    )
    cleaned = nullify_out_of_range(examples, VALID_RANGES)
    graduates = shuffled_ranks(cleaned, "line", "record", among={RECORD: "true"})

    def write_tables(folder: str) -> None:
        for name, df in {"student_records": students, "graduates": graduates}.items():
            files.write_table(cast_to_schema(df, name), table_path(folder, name))

    folder, cast_failures, violations = run_in_parallel(
        spark,
        lambda: out.publish("tables", write_tables),
        lambda: count_cast_failures(students, "student_records"),
        lambda: collect_bounded(range_violations(examples, VALID_RANGES), "columns"),
    )
    out_of_range = {row["column_name"]: row["n_out_of_range"] for row in violations}
    out.json("blanked", {"wrong_type": cast_failures, "out_of_range": out_of_range})
    return load(spark, folder, "graduates")


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file from its contents."""
    return uploads.infer_column_types(_read_upload_lines(spark, data_dir))


def _ingest(
    lines: DataFrame, upload_format: uploads.UploadFormat, out: OutputFolder
) -> DataFrame:
    with (
        cached(uploads.validate_headers(lines, upload_format)) as header_checks,
        cached(uploads.parse_lines(lines, header_checks, upload_format)) as parsed,
    ):
        students, _, _ = run_in_parallel(
            out.spark,
            lambda: out.table("students", uploads.filter_valid_lines(parsed)),
            lambda: out.table("rejected_lines", uploads.rejected_lines(parsed)),
            lambda: out.table("rejected_files", uploads.rejected_files(header_checks)),
        )
    return students


def _read_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "upload_lines")
    if files.exists(spark, path):
        return files.read_table(spark, path, schema=SCHEMAS["upload_lines"])
    return read_upload_folder(spark, data_dir)
