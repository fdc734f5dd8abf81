import pandas as pd
import pytest

from cohortkit.operators import cleaning
from cohortkit.operators.cleaning import Cleaner, ValidRange
from cohortkit.operators.columns import classify_columns, feature_columns
from cohortkit.plans.cleaning import clean_student_records
from cohortkit.sources.outputs import OutputFolder
from tests.comparing import assert_same_rows

NAN = float("nan")


def test_nan_is_treated_as_null_and_negative_zero_as_zero(table):
    df = table(
        "x double, y double, text string",
        [
            (None, 1, "a"),
            (NAN, 1, "a"),
            (1, None, "a"),
            (0.0, 1, ""),
            (-0.0, 1, ""),
            (0, 1, None),
        ],
    )
    assert cleaning.count_duplicates(df).collect() == [(6, 4, 2)]
    assert cleaning.drop_duplicate_rows(df).count() == 4
    assert cleaning.drop_incomplete_rows(df, ["x", "text"]).count() == 3


def test_bounds_are_inclusive_and_out_of_range_values_are_nullified(table):
    df = table("`a b.c` double", [(-1,), (0,), (10,), (10.5,), (None,), (NAN,)])
    rules = {"a b.c": ValidRange(0, 10)}
    nullified_df = cleaning.nullify_out_of_range(df, rules)
    assert [row[0] for row in nullified_df.collect()] == [None, 0, 10, None, None, None]
    assert cleaning.range_violations(df, rules).collect() == [("a b.c", 4, 2)]
    assert [
        row[0] for row in cleaning.fill_median(nullified_df, ["a b.c"]).take(2)
    ] == [5, 0]


def test_only_prefill_median_includes_out_of_range_values(table):
    values = [(1, -9), (2, -9), (3, -9), (4, 1), (5, 4), (6, None), (6, -5), (6, -5)]
    deduplicated_df = cleaning.deduplicate_with_counts(
        table("id int, x int, y int", [(*v, None) for v in values])
    )
    cleaner = Cleaner.fit(deduplicated_df, ["x"], {"x": ValidRange(0)}, ["x", "y"])
    assert (cleaner.prefill_values, cleaner.fill_values) == (
        {"x": -7},
        {"x": 2.5, "y": None},
    )
    assert cleaner.audit(deduplicated_df).collect() == [
        ("x", 1, 1, -7, 5, 5, 2.5, 0, 8, 1, 1),
        ("y", 8, 0, None, 0, 0, None, 7, 8, 1, 1),
    ]


def test_cleaned_csv_from_latest_run_round_trips(spark, data_dir, messy_dir, tmp_path):
    clean_student_records(spark, data_dir, str(tmp_path))
    cleaned_df = clean_student_records(spark, messy_dir, str(tmp_path))
    written_df = OutputFolder(spark, str(tmp_path)).read(
        "cleaned_csv", "csv", cleaned_df.schema
    )
    assert_same_rows(written_df.toArrow(), cleaned_df.toArrow(), tolerance=0)
    assert pd.read_csv(tmp_path / "audit.csv").missing_after.tolist() == [0] * 23


def test_columns_are_classified_by_type_and_validated_eagerly(table):
    df = table("id int, x decimal(5,2), flag boolean, city string, day date, y int", [])
    assert classify_columns(df, ["id"]) == (("x", "y"), ("flag", "city"))
    assert feature_columns(df, "y", ["id", "day"]) == ("x", "flag", "city")
    with pytest.raises(ValueError, match="Missing required columns: label, salary"):
        feature_columns(df, "label", ["salary"])
    with pytest.raises(ValueError, match="No feature columns"):
        feature_columns(df.select("id", "y"), "y", ["id"])
