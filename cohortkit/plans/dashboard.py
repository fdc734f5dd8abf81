"""Jobs for the portal's dashboard and student list. A null ``placed`` counts as not placed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.expressions import rounded_ratio
from cohortkit.operators import outcomes
from cohortkit.operators.quantiles import MEDIAN, quantiles
from cohortkit.sources.tables import load

# Band edges and categories for the dashboard charts. Salaries are in lakh per year.
SALARY_EDGES = (0, 2, 4, 6, 8, 10, 12)
CGPA_EDGES = (6, 7, 8, 9, 10)
MAIN_BRANCHES = ("CSE", "ECE", "MECH")

DEFAULT_SEARCHES = ("VEL", "r. ", "É", "")


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics: student counts, placement rate and mean salary, CGPA and aptitude."""
    roster = load(spark, data_dir, "student_roster")
    return outcomes.aggregate_outcomes(
        roster, "placed", ["salary"], ["cgpa", "aptitude"]
    ).selectExpr(
        "n AS total_students",
        "n_placed AS placed_students",
        "n - n_placed AS not_placed_students",
        f"{rounded_ratio('100 * n_placed', 'n', 2)} AS placed_pct",
        f"{rounded_ratio('100 * (n - n_placed)', 'n', 2)} AS not_placed_pct",
        "avg_salary",
        "avg_cgpa",
        "avg_aptitude",
    )


def salary_band_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of all placed students in each salary band."""
    placed_students = load(spark, data_dir, "student_roster").filter("placed")
    return outcomes.band_shares(placed_students, "salary", SALARY_EDGES)


def placement_rate_by_cgpa_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the placement rate for each CGPA band."""
    roster = load(spark, data_dir, "student_roster")
    return outcomes.rate_by_band(roster, "cgpa", CGPA_EDGES, "placed")


def placed_branch_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each main branch's share of placed students, grouping the rest as "Others"."""
    placed_students = load(spark, data_dir, "student_roster").filter("placed")
    shares = outcomes.category_shares(
        placed_students, "branch", MAIN_BRANCHES, rest="Others"
    )
    return shares.withColumnRenamed("category", "branch_group")


def placement_rate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the placement rate for each graduating batch."""
    roster = load(spark, data_dir, "student_roster").filter("batch_year IS NOT NULL")
    return outcomes.aggregate_outcomes(roster, "placed", by=["batch_year"])


def search_student_roster(
    spark: SparkSession, data_dir: str, search_terms: Sequence[str] = DEFAULT_SEARCHES
) -> DataFrame:
    """Find students whose name contains each search term. Salary is null for unplaced students."""
    matches = outcomes.search_rows(
        load(spark, data_dir, "student_roster"), "full_name", search_terms
    )
    return matches.selectExpr(
        "search_text",
        "student_id",
        "full_name",
        "cgpa",
        "internships",
        "aptitude",
        "placed",
        "if(placed, salary, NULL) AS salary",
    )


def college_placement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard metrics and exact median salary for every college in ``colleges``."""
    roster = load(spark, data_dir, "student_roster").filter("college_id IS NOT NULL")
    totals = outcomes.aggregate_outcomes(
        roster, "placed", ["salary"], ["cgpa"], by=["college_id"]
    )
    medians = quantiles(
        roster.filter("placed"), ["salary"], MEDIAN, by=["college_id"]
    ).drop("n")
    return (
        load(spark, data_dir, "colleges")
        .join(totals, "college_id", "left")
        .join(medians, "college_id", "left")
        .selectExpr(
            "college_id",
            "college_name",
            "college_tier",
            "coalesce(n, 0) AS n",
            "coalesce(n_placed, 0) AS n_placed",
            "placed_pct",
            "avg_salary",
            "median AS median_salary",
            "avg_cgpa",
        )
    )
