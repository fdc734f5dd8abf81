"""Input table schemas and their batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortkit.functions.expressions import aliased_columns
from cohortkit.runtime import collect_single_row
from cohortkit.sources import files

BATCH_BYTES_SETTING = "spark.cohortkit.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 64 << 30

_STUDENT_SCHEMA = """
    student_id bigint, college_id bigint, batch_year bigint,
    gender string, city string, branch string, specialisation string,
    hostel string, history_of_backlogs string, college_tier string, cgpa_tier string,
    sgpa_sem1 double, sgpa_sem2 double, sgpa_sem3 double, sgpa_sem4 double,
    sgpa_sem5 double, sgpa_sem6 double, sgpa_sem7 double, sgpa_sem8 double,
    cgpa double, attendance_percent double,
    internships bigint, projects bigint, workshops double,
    certifications bigint, publications bigint,
    aptitude_test_score double, soft_skills_rating double,
    coding_test_score double, mock_interview_score double,
    extra_curricular bigint, is_anomaly bigint, placement_status bigint, salary_package double
"""

SCHEMAS = {
    "student_records": _STUDENT_SCHEMA,
    "graduates": f"record_id bigint, {_STUDENT_SCHEMA}",
    "upload_lines": """
        upload_id bigint, line_no bigint, college_id bigint, uploaded_at timestamp_ntz,
        line_text string
    """,
    "form_requests": """
        request_id bigint, student_id bigint, college_id bigint,
        submitted_at timestamp_ntz, received_at timestamp_ntz,
        cgpa string, soft_skills string, internships string, backlogs string, projects string,
        extra_curricular string, aptitude string, communication string
    """,
    "outcome_reports": """
        report_id bigint, student_id bigint, college_id bigint,
        reported_at timestamp_ntz, received_at timestamp_ntz, placed boolean, salary double
    """,
    "model_scores": """
        student_id bigint, model_name string, college_id bigint, scored_at timestamp_ntz,
        true_label bigint, score double
    """,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def cast_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Cast to a table's schema. Missing columns and values that don't fit their type become null."""
    return df.select(*aliased_columns(**_build_cast_expressions(df, table_name)))


def count_cast_failures(df: DataFrame, table_name: str) -> dict[str, int]:
    """Count the values in each column that ``cast_to_schema`` converts to null."""
    cast_exprs = _build_cast_expressions(df, table_name)
    failure_count_exprs = {
        c: f"count({c}) - count({cast_exprs[c]})" for c in df.columns if c in cast_exprs
    }
    return collect_single_row(df.agg(*aliased_columns(**failure_count_exprs)))


def _build_cast_expressions(df: DataFrame, table_name: str) -> dict[str, str]:
    cast_exprs = {}
    for field in StructType.fromDDL(SCHEMAS[table_name]):
        source_expr = field.name if field.name in df.columns else "NULL"
        cast_expr = f"try_cast({source_expr} AS {field.dataType.simpleString()})"
        cast_exprs[field.name] = f"if({cast_expr} = {source_expr}, {cast_expr}, NULL)"
    return cast_exprs


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using the schema stored in its files so jobs can detect missing columns."""
    return files.read_table(spark, table_path(data_dir, table_name))


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema and a bounded micro-batch size."""
    path = table_path(data_dir, table_name)
    if not files.is_directory(spark, path):
        # The file stream source requires a directory or glob, so pass a single file as a glob.
        path = table_path(data_dir, f"{{{table_name}}}")
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.load(
        path, "parquet", SCHEMAS[table_name], maxBytesPerTrigger=max_batch_bytes
    )
