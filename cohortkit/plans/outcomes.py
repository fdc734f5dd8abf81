"""Incremental upserts of college outcome reports into the stored student list."""

import itertools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.expressions import aliased_columns
from cohortkit.operators.outcomes import get_latest_rows
from cohortkit.runtime import collect_single_row
from cohortkit.sources import files
from cohortkit.sources.batch_tables import MergeTable, get_latest_batch_id
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import load

# Report fields. Order matters: the first two determine which of a student's reports is the latest.
_REPORT_COLUMNS = ("reported_at", "report_id", "college_id", "placed", "salary")

# A student's roster entry and their latest report. Either may be null.
_STORED_SCHEMA = """
    student_id bigint,
    listed struct<full_name string, college_id bigint, placed boolean, salary double>,
    report struct<
        reported_at timestamp_ntz, report_id bigint, college_id bigint,
        placed boolean, salary double
    >
"""


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return each student's latest report by ``reported_at``, breaking ties by highest ID."""
    projected = reports.selectExpr("student_id", *_REPORT_COLUMNS)
    return get_latest_rows(projected, ["student_id"], ["reported_at", "report_id"])


def student_list(out: OutputFolder) -> MergeTable:
    """Return the student table. Merges use ``max``, so they are idempotent and order-independent."""
    max_exprs = {name: f"max({name})" for name in ("listed", "report")}
    return MergeTable(
        out.child("student_list"),
        _STORED_SCHEMA,
        combine=lambda df: df.groupBy("student_id").agg(*aliased_columns(**max_exprs)),
    )


def merge_reports(table: MergeTable, reports: DataFrame) -> None:
    """Merge one batch of reports. The cost depends on the batch size, not the table size."""
    report_expr = f"struct({', '.join(_REPORT_COLUMNS)})"
    changes = reports.select("student_id", *aliased_columns(report=report_expr))
    table.merge(get_latest_batch_id(table.folder) + 1, changes)


def merge_outcome_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 4
) -> DataFrame:
    """Upsert late and corrected reports into the student list, and return its final state.

    The first run stores the roster. Reports are then merged in ``batches`` ranges of ``received_at``,
    after which their files are recorded in ``merged_files``. A later run with the same ``out_dir``,
    after an interruption or with new reports, merges every file that is not recorded there or has
    changed since, regardless of when its reports were received.
    """
    out = OutputFolder.for_job(spark, out_dir, "merge_outcome_reports")
    table, reports = student_list(out), load(spark, data_dir, "outcome_reports")
    if get_latest_batch_id(table.folder) < 0:
        roster_expr = "struct(full_name, college_id, placed, salary) AS listed"
        table.merge(
            0,
            load(spark, data_dir, "student_roster").selectExpr(
                "student_id", roster_expr
            ),
        )
    input_files = {
        path: [*files.get_size_and_mtime(spark, path)]
        for path in files.list_input_paths(reports)
    }
    manifest_dir = out.current("merged_files")
    merged_files = (
        files.read_json(spark, f"{manifest_dir}/files.json") if manifest_dir else {}
    )
    if pending_paths := [
        path for path, state in input_files.items() if merged_files.get(path) != state
    ]:
        reports = spark.read.schema(reports.schema).parquet(*pending_paths)
        for time_filter in _build_time_range_filters(reports, batches):
            merge_reports(table, reports.filter(time_filter))
        out.publish(
            "merged_files",
            lambda path: files.write_json(spark, f"{path}/files.json", input_files),
        )
    return table.read().selectExpr(
        "student_id",
        "listed.full_name",
        "nvl2(listed, listed.college_id, report.college_id) AS college_id",
        "nvl2(report, report.placed, listed.placed) AS placed",
        "nvl2(report, report.salary, listed.salary) AS salary",
        "report.report_id",
        "nvl2(report, nvl2(listed, 'updated', 'inserted'), 'unchanged') AS merge_action",
    )


def _build_time_range_filters(reports: DataFrame, batches: int) -> list[str]:
    """Build predicates for equal-length time ranges that can be pushed down to the Parquet scan."""
    bounds = collect_single_row(
        reports.agg(*aliased_columns(first="min(received_at)", last="max(received_at)"))
    )
    if bounds["first"] is None:
        return []
    duration = bounds["last"] + datetime.resolution - bounds["first"]
    edges = sorted(
        {bounds["first"] + duration * step / batches for step in range(batches + 1)}
    )
    return [
        f"received_at >= {_timestamp_literal(start)} AND received_at < {_timestamp_literal(end)}"
        for start, end in itertools.pairwise(edges)
    ]


def _timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"
