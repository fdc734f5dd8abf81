"""Test report jobs on small inputs against hand-calculated expected results."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cohortkit.jobs import discover_jobs
from cohortkit.runtime import records_to_dataframe
from cohortkit.sources.tables import SCHEMAS

NAN = float("nan")
TABLE_SCHEMAS = SCHEMAS | {
    "colleges": "college_id bigint, college_name string, college_tier string",
    "student_roster": """
        student_id bigint, full_name string, college_id bigint, cgpa double, aptitude bigint,
        placed boolean, salary double
    """,
}

# The names are made up for the test.
ROSTER = (
    "student_id full_name college_id cgpa aptitude placed salary",
    (1, "Asha", 10, 8.0, 70, True, 9.0),
    (2, "Bo", 10, NAN, None, True, 0.0),
    (3, "Cy", 10, 6.0, 50, True, 3.0),
    (4, "Dee", 10, 7.0, None, None, 50.0),
    (5, "Eli", 99, 79.0, 30, False, None),
    (6, "Fay", None, None, None, True, NAN),
)


def day(day_of_month):
    return datetime(2026, 1, day_of_month)


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that takes each table as space-separated column names followed by rows."""

    def run_job(job_name, **tables):
        for name, (columns, *rows) in tables.items():
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            records_to_dataframe(spark, records, TABLE_SCHEMAS[name]).coalesce(
                1
            ).write.parquet(f"{tmp_path}/{name}.parquet")
        return set(
            map(tuple, discover_jobs()[job_name](spark, str(tmp_path)).collect())
        )

    return run_job


def test_box_plot_statistics(run):
    grades = [(1, grade) for grade in (-9.0, 4.0, 5.0, 6.0, 8.0, 12.0, NAN)] + [
        (0, 7.0),
        (None, 1.0),
    ]
    assert run(
        "box_stats_by_class", student_records=("placement_status cgpa", *grades)
    ) == {
        ("cgpa", 1, 6, 4.25, 5.5, 7.5, 4.0, 12.0, 1),
        ("cgpa", 0, 1, 7.0, 7.0, 7.0, 7.0, 7.0, 0),
    }


def test_category_placement_rates(run):
    rows = [("Yes", 1)] * 15 + [("Yes", 0), ("yes", 1), ("No", None), (None, 0)]
    assert run(
        "category_placement_rates", student_records=("hostel placement_status", *rows)
    ) == {
        ("hostel", "Yes", 1, 15, 0.938),
        ("hostel", "Yes", 0, 1, 0.062),
        ("hostel", "yes", 1, 1, 1.0),
        ("hostel", "yes", 0, 0, 0.0),
    }


def test_dashboard_totals(run):
    assert run("dashboard_totals", student_roster=ROSTER) == {
        (6, 4, 2, 66.67, 33.33, 4.0, 25.0, 50.0)
    }


def test_college_placement_report(run):
    colleges = (
        "college_id college_name college_tier",
        (10, "North", "Tier1"),
        (20, "South", None),
    )
    assert run(
        "college_placement_report", student_roster=ROSTER, colleges=colleges
    ) == {
        (10, "North", "Tier1", 4, 3, 75.0, 4.0, 3.0, 7.0),
        (20, "South", None, 0, 0, None, None, None, None),
    }


def test_model_quality_by_college(run):
    rows = [
        (1, 10, 1, 0.75),
        (1, 10, 1, 0.75),
        (2, 10, 1, 0.5),
        (3, 10, 0, 0.5),
        (4, 10, 0, 0.25),
    ]
    rows += [(5, 10, -1, 0.5), (6, 10, 1, 1.5), (7, 20, 1, 1.0), (8, None, 0, 0.0)]
    scores = (
        "student_id college_id true_label score model_name",
        *((*row, "m") for row in rows),
    )
    assert run("college_model_quality", model_scores=scores) == {
        ("m", 10, 4, 2, 0.75, 0.15625, 0.875),
        ("m", 20, 1, 1, 1.0, 0.0, None),
    }


def test_roc_curve_drops_intermediate_collinear_points(run):
    rows = [
        (i, "m", label, 1 - i / 8) for i, label in enumerate([1, 1, 1, 0, 0, 1, 0, 0])
    ]
    points = run(
        "roc_curve_points",
        model_scores=("student_id model_name true_label score", *rows),
    )
    expected_points = {
        (0, 0, None),
        (1, 0, 1.0),
        (3, 0, 0.75),
        (3, 2, 0.5),
        (4, 2, 0.375),
        (4, 4, 0.125),
    }
    assert {point[1:4] for point in points} == expected_points


def test_scorecard_predictions_join_to_latest_subsequent_outcome(run):
    def make_form_request(request_id, student_id, submitted_day, cgpa):
        return (request_id, student_id, day(submitted_day), cgpa, *["0"] * 7)

    feature_columns = "cgpa soft_skills internships backlogs projects extra_curricular aptitude communication"
    form_requests = [
        make_form_request(1, 1, 1, "4.5"),
        make_form_request(2, 1, 5, "9"),
        make_form_request(3, 1, 6, "0"),
        make_form_request(4, 2, 1, "4.5"),
    ]
    form_requests += [
        make_form_request(5, 2, 2, "oops"),
        make_form_request(6, 3, 1, "9"),
        (7, 4, day(1), "9", "0", "3", *["0"] * 5),
    ]
    reports = [
        (1, 1, day(2), False),
        (2, 1, day(5), True),
        (3, 2, day(3), True),
        (4, 3, day(3), None),
    ]
    assert run(
        "evaluate_scorecard_on_outcomes",
        form_requests=(
            f"request_id student_id submitted_at {feature_columns}",
            *form_requests,
        ),
        outcome_reports=(
            "report_id student_id reported_at placed",
            *reports,
            (5, 4, day(3), False),
        ),
    ) == {
        (True, False, 2, 30.0),
        (True, True, 0, None),
        (False, False, 0, None),
        (False, True, 1, 50.0),
    }


def test_merge_upserts_latest_report_by_event_time(run):
    reports = (
        "report_id student_id college_id reported_at received_at placed salary",
        (1, 1, 20, day(5), day(5), False, None),
        (2, 1, 20, day(1), day(9), True, 7.0),
        (3, 7, 30, day(2), day(8), True, 4.0),
        (4, 7, 40, day(2), day(2), True, 5.0),
    )
    assert run(
        "merge_outcome_reports", student_roster=ROSTER[:3], outcome_reports=reports
    ) == {
        (1, "Asha", 10, False, None, 1, "updated"),
        (2, "Bo", 10, True, 0.0, None, "unchanged"),
        (7, None, 40, True, 5.0, 4, "inserted"),
    }


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("approx_distinct_values", 34),
        ("target_correlations", 21),
        ("stream_record_quality", 23),
        ("range_violation_report", 15),
    ],
)
def test_empty_input_returns_one_row_per_column(spark, data_dir, tmp_path, job, rows):
    empty_table = pq.read_schema(f"{data_dir}/student_records.parquet").empty_table()
    pq.write_table(empty_table, tmp_path / "student_records.parquet")
    assert [row[1] for row in discover_jobs()[job](spark, str(tmp_path)).collect()] == [
        0
    ] * rows
