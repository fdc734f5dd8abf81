"""Streaming job that updates college placement metrics from outcome reports and corrections."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cohortkit.functions.expressions import aliased_columns, number
from cohortkit.operators.outcomes import percent
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import read_table_stream
from cohortkit.streaming.batches import process_available_batches, create_totals_table

# Each state key costs one Python call, so students are hashed into buckets. The bucket count must
# not change when resuming from a checkpoint.
STATE_BUCKETS = 4096

_OUTCOME_SCHEMA = (
    "has_college boolean, college_id bigint, placed boolean, salary double"
)
_REPORT_DTYPE = np.dtype(
    [
        *((name, "<i8") for name in ("student_id", "held", "report_id", "college_id")),
        *(("salary", "<f8"), ("has_college", "?"), ("placed", "?")),
    ]
)
_COLLEGE_SCHEMA = """
    college_id bigint, n bigint, n_placed bigint,
    n_salaries bigint, salary_sum decimal(38, 12), outsized_sum double
"""


def stream_college_placements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate placements by college, using only the latest report for each student.

    The latest reports are kept in streaming state, so a batch touches only its students' buckets.
    It retracts those students' previous contributions from ``college_totals`` and adds their new
    ones.
    """
    output = OutputFolder.for_job(spark, out_dir, "stream_college_placements")
    college_totals = create_totals_table(
        output.child("college_totals"), ["college_id"], _COLLEGE_SCHEMA
    )
    deltas_df = _compute_college_deltas(
        _build_report_changelog(read_table_stream(spark, data_dir, "outcome_reports"))
    )
    process_available_batches(
        deltas_df,
        output,
        lambda batch_df, batch_id: college_totals.merge(batch_id, batch_df),
    )
    return (
        college_totals.read()
        .where("n > 0")
        .selectExpr(
            "college_id",
            "n",
            "n_placed",
            f"{percent('n_placed', 'n')} AS placed_pct",
            "try_divide(double(salary_sum) + outsized_sum, n_salaries) AS avg_salary",
        )
    )


def _build_report_changelog(reports_df: DataFrame) -> DataFrame:
    """Emit each student's new latest report with ``sign`` 1 and the superseded report with -1.

    Nulls are filled first, since pandas would lose precision on 64-bit IDs in a column with nulls.
    """
    event_time_expr = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', reported_at)"
    )
    min_long = f"{-(2**63)}L"
    bucketed_df = reports_df.select(
        *aliased_columns(
            bucket=f"nvl2(student_id, pmod(xxhash64(student_id), {STATE_BUCKETS}), -1)",
            student_id="coalesce(student_id, 0)",
            held=f"coalesce({event_time_expr}, {min_long})",
            report_id=f"coalesce(report_id, {min_long})",
            has_college="college_id IS NOT NULL",
            college_id="coalesce(college_id, 0)",
            placed="coalesce(placed, false)",
            salary="coalesce(salary, double('NaN'))",
        )
    )
    return (
        bucketed_df.mapInArrow(_keep_latest_per_batch, bucketed_df.schema)
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_report_state,
            f"sign int, {_OUTCOME_SCHEMA}",
            "newest binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            "sign",
            "if(has_college, college_id, NULL) AS college_id",
            "placed",
            "salary",
        )
    )


def _keep_latest_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate before the shuffle to limit skew from students with many corrections."""
    for batch in batches:
        sort_keys = (
            batch[name].to_numpy()
            for name in ("report_id", "held", "student_id", "bucket")
        )
        yield batch.take(_newest(*sort_keys))


def _update_report_state(
    _: tuple, parts: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    current_reports = np.frombuffer(
        state.get[0] if state.exists else b"", _REPORT_DTYPE
    )
    for pdf in parts:
        new_reports = np.rec.fromarrays(
            [pdf[name].to_numpy() for name in _REPORT_DTYPE.names], _REPORT_DTYPE
        )
        reports = np.concatenate([new_reports, current_reports])
        latest_indices = _newest(
            reports["report_id"], reports["held"], reports["student_id"]
        )
        signs = np.bincount(latest_indices, minlength=len(reports)) - (
            np.arange(len(reports)) >= len(new_reports)
        )
        current_reports, changed_reports = reports[latest_indices], reports[signs != 0]
        if len(changed_reports):
            state.update((current_reports.tobytes(),))
            outcome_columns = {
                name: changed_reports[name]
                for name in ("has_college", "college_id", "placed", "salary")
            }
            yield pd.DataFrame({"sign": signs[signs != 0], **outcome_columns})


def _newest(
    report_ids: np.ndarray, event_times: np.ndarray, *student_keys: np.ndarray
) -> np.ndarray:
    """Return the index of each student's latest report, keeping the last of any duplicates."""
    sorted_indices = np.lexsort([report_ids, event_times, *student_keys])
    is_latest = np.ones(len(sorted_indices), bool)
    is_latest[:-1] = np.any(
        [np.diff(key[sorted_indices]) != 0 for key in student_keys], axis=0
    )
    return sorted_indices[is_latest]


def _compute_college_deltas(changelog_df: DataFrame) -> DataFrame:
    """Convert the report changelog to deltas for college totals, where ``sign`` -1 is a retraction.

    Salaries are summed as decimals so retractions leave no rounding error. Salaries that overflow
    the decimal type are summed separately as doubles.
    """
    return (
        changelog_df.where("college_id IS NOT NULL")
        .selectExpr("*", f"sign * if(placed, {number('salary')}, NULL) AS amount")
        .selectExpr("*", "try_cast(amount AS decimal(26, 12)) AS exact")
        .select(
            "college_id",
            *aliased_columns(
                n="bigint(sign)",
                n_placed="if(placed, sign, 0L)",
                n_salaries="nvl2(amount, sign, 0L)",
                salary_sum="coalesce(exact, 0)",
                outsized_sum="nvl2(exact, 0D, coalesce(amount, 0))",
            ),
        )
    )
