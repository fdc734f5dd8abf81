"""Jobs for the portal's "what are my chances" form, which uses rule-based scoring."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.expressions import array, aliased_columns
from cohortkit.operators import forms
from cohortkit.operators.forms import AmountRule, Field, Scorecard
from cohortkit.operators.outcomes import get_latest_rows
from cohortkit.plans.outcomes import get_latest_reports
from cohortkit.sources.tables import load

REQUEST_SALTS = 1024

FIELDS = (
    Field("cgpa", maximum=10),
    Field("soft_skills", maximum=10),
    Field("internships", whole=True),
    Field("backlogs", whole=True),
    Field("projects", whole=True),
    Field("extra_curricular", maximum=10),
    Field("aptitude", maximum=100),
    Field("communication", maximum=10),
)

# The portal's scorecard: points per unit of each field, and their conversion to a percentage.
PLACEMENT_CHANCE = Scorecard(
    weights={
        "cgpa": 8,
        "soft_skills": 2.5,
        "internships": 6,
        "projects": 3,
        "backlogs": -12,
        "extra_curricular": 1.2,
        "aptitude": 0.35,
        "communication": 2.5,
    },
    divisor=1.8,
    lowest=2,
    highest=98,
    cutoff=50,
)

# The portal's salary heuristic, in lakh per year.
EXPECTED_SALARY = AmountRule(
    intercept=3.0,
    weights={"cgpa": 1.1, "internships": 0.6, "projects": 0.3, "aptitude": 0.02},
    baselines={"cgpa": 6},
    floor=3.0,
    discount=0.55,
    discounted_floor=2.5,
)

# Multipliers that scale each field to the profile chart's 0-100 range.
AXIS_FACTORS = {
    "cgpa": 10,
    "soft_skills": 10,
    "internships": 20,
    "projects": 15,
    "extra_curricular": 10,
    "aptitude": 1,
    "communication": 10,
}


def score_valid_requests(requests: DataFrame) -> DataFrame:
    """Drop invalid requests and add placement and salary predictions to the rest."""
    typed_requests = forms.cast_fields(
        forms.filter_valid_forms(requests, FIELDS), FIELDS
    )
    return EXPECTED_SALARY.transform(PLACEMENT_CHANCE.transform(typed_requests))


def select_response_columns(scored_requests: DataFrame) -> DataFrame:
    """Map ``verdict``, ``chance`` and ``amount`` to the portal's response columns."""
    return scored_requests.selectExpr(
        "request_id",
        "verdict AS placed",
        "chance AS prob_placed",
        "100 - chance AS prob_not_placed",
        "amount AS salary",
    )


def validate_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid fields of every request. Only error rows are shuffled for deduplication."""
    requests = load(spark, data_dir, "form_requests")
    return forms.find_field_errors(requests, FIELDS, ["request_id"]).distinct()


def score_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct valid request: placement probability, prediction and expected salary."""
    return select_response_columns(
        score_valid_requests(load(spark, data_dir, "form_requests"))
    ).distinct()


def form_profile_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale seven fields of every valid request to the profile chart's 0-100 range."""
    valid_requests = forms.filter_valid_forms(
        load(spark, data_dir, "form_requests"), FIELDS
    )
    return forms.scale_profile_axes(
        valid_requests.select("request_id", *AXIS_FACTORS), AXIS_FACTORS
    ).distinct()


def evaluate_scorecard_on_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix from each student's latest outcome and last prediction before it."""
    requests = load(spark, data_dir, "form_requests").filter("student_id IS NOT NULL")
    outcomes = get_latest_reports(load(spark, data_dir, "outcome_reports")).filter(
        "placed IS NOT NULL"
    )
    cells = []
    for actual, predicted in itertools.product(("false", "true"), repeat=2):
        cell_condition = f"placed = {actual} AND verdict = {predicted}"
        cells.append(
            f"struct({actual} AS actual, {predicted} AS predicted, count_if({cell_condition}) AS n, "
            f"avg(chance) FILTER (WHERE {cell_condition}) AS mean_prob_placed)"
        )
    confusion_matrix = _join_latest_predictions(requests, outcomes).agg(
        *aliased_columns(cells=array(cells))
    )
    return confusion_matrix.selectExpr("inline(cells)")


def _join_latest_predictions(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each student's outcome to their latest valid, scored request as of ``reported_at``.

    Requests are salted to avoid skew from students with very many submissions. Each outcome is
    replicated only to the salt values present in that student's requests.
    """
    salted_requests = requests.select(
        "*", *aliased_columns(salt=f"pmod(xxhash64(request_id), {REQUEST_SALTS})")
    )
    salted_outcomes = outcomes.select("student_id", "reported_at", "placed").join(
        salted_requests.select("student_id", "salt").distinct(), "student_id"
    )
    prior_predictions = (
        score_valid_requests(salted_requests)
        .select("student_id", "salt", "submitted_at", "request_id", "verdict", "chance")
        .distinct()
        .join(salted_outcomes, ["student_id", "salt"])
        .filter("submitted_at <= reported_at")
        .drop("salt", "reported_at")
    )
    return get_latest_rows(
        prior_predictions, ["student_id"], ["submitted_at", "request_id"]
    )
