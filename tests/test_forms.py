"""Tests for form validation and scoring. All form data is synthetic."""

import pytest

from cohortkit.operators import forms
from cohortkit.plans.forms import (
    AXIS_FACTORS,
    FIELDS,
    select_response_columns,
    score_valid_requests,
)

SCHEMA = ", ".join(["request_id int", *(f"{field.name} string" for field in FIELDS)])


@pytest.fixture
def submitted(table):
    def build_requests(*entries):
        rows = ([entry.get(field.name, "0") for field in FIELDS] for entry in entries)
        return table(
            SCHEMA, [(request_id, *values) for request_id, values in enumerate(rows)]
        )

    return build_requests


def test_reports_first_validation_error_per_field(submitted):
    reasons = {
        None: "missing",
        "  ": "missing",
        **dict.fromkeys(
            ["\t1", "1\n", "1.", ".5", "+1", "1e1", "١", "1;1", "1" * 10], "malformed"
        ),
        **dict.fromkeys(["-0.1", "10.01"], "out_of_range"),
        **dict.fromkeys([" 10 ", "-0", "007.50"]),
    }
    requests_df = submitted(*({"cgpa": text} for text in reasons), {"projects": "1.0"})
    errors_df = forms.find_field_errors(requests_df, FIELDS, []).select(
        "raw_value", "reason"
    )
    expected = {text: reason for text, reason in reasons.items() if reason}
    assert dict(errors_df.collect()) == expected | {"1.0": "malformed"}
    assert forms.filter_valid_forms(requests_df, FIELDS).count() == 3


def test_scorecard_clamps_probability_and_applies_salary_floor(submitted):
    ratings = dict.fromkeys(
        ["cgpa", "soft_skills", "extra_curricular", "communication"], "10"
    )
    best = {**ratings, "aptitude": "100", "internships": "4", "projects": "5"}
    responses_df = select_response_columns(
        score_valid_requests(submitted({}, best, {**best, "backlogs": "999999999"}))
    )
    assert [tuple(row)[1:4] for row in responses_df.collect()] == [
        (False, 2, 98),
        (True, 98, 2),
        (False, 2, 98),
    ]
    salaries = [row.salary for row in responses_df.collect()]
    assert salaries == pytest.approx([2.5, 13.3, 7.315], abs=0.0051)


def test_scores_and_profile_axes_round_half_to_even(submitted):
    grades = ["7.125", "7.135", "7.1250000000000", "7.12500000000000000001"]
    requests_df = submitted(
        {"soft_skills": "1.8"}, *({"cgpa": grade} for grade in grades)
    )
    assert score_valid_requests(requests_df).first().chance == 2
    axes_df = forms.scale_profile_axes(requests_df, AXIS_FACTORS)
    assert [row.cgpa for row in axes_df.collect()] == [0, 71.2, 71.4, 71.2, 71.3]
