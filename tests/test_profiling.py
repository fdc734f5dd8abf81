import numpy as np
import pandas as pd
import pytest

from cohortkit.operators import outcomes, profiling
from cohortkit.operators.correlation import correlation_matrix, target_correlations
from cohortkit.plans import profiling as jobs


@pytest.fixture(scope="module")
def records(data_dir):
    return pd.read_parquet(f"{data_dir}/student_records.parquet")


def test_correlation_handles_outliers_large_offsets_and_constant_values(spark):
    rng, n = np.random.default_rng(3), 9000
    base = rng.normal(size=n)
    rare_mask = np.arange(n) % 500 == 0
    pdf = pd.DataFrame(
        {
            "offset": 1e9 + base,
            "outliers": np.where(rare_mask, 1e15, base + rng.normal(size=n)),
            "gaps": np.where(rare_mask, np.nan, rng.normal(size=n) - base),
            "flat_in_pair": np.where(rare_mask, base, 0.1),
            "flat": 0.3,
            "empty": np.nan,
        }
    )
    for col_a, col_b, pair_count, r in correlation_matrix(
        spark.createDataFrame(pdf), pdf.columns
    ).collect():
        x, y = pdf[[col_a, col_b]].dropna().to_numpy().T
        has_variance = len(set(x)) > 1 and len(set(y)) > 1
        assert pair_count == len(x)
        assert r == (
            pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-8) if has_variance else None
        )


def test_constant_features_rank_last_in_column_order(table):
    df = table(
        "flat int, weak int, empty int, strong int, y int", [(1, 1, None, 9, 0)] * 2
    )
    df = df.union(table(df.schema.toDDL(), [(1, 1, None, 2, 1), (1, 2, None, 2, 1)]))
    ranked = target_correlations(df, df.columns[:4], "y").orderBy("position").collect()
    assert [row.feature for row in ranked] == ["strong", "weak", "flat", "empty"]
    assert [row.r for row in ranked] == [
        pytest.approx(-1),
        pytest.approx(3**-0.5),
        None,
        None,
    ]


def test_histogram_includes_upper_edge_and_widens_single_value_range(table):
    df = table(
        "g string, x double", [("a", 0), ("a", 4), ("a", 1), ("a", None), ("b", 7)]
    )
    bins = profiling.histogram(df, "x", 4, ["g"]).orderBy("g", "bin").collect()
    assert [row.n for row in bins] == [1, 1, 0, 1, 0, 0, 1, 0]
    assert (bins[4].bin_low, bins[7].bin_high) == (6.5, 7.5)
    assert [row.n for row in profiling.histogram(df, "x", 2).collect()] == [2, 2]


def test_empty_bands_and_empty_input_yield_zero_count_rows(table):
    df = table("x double, won boolean", [(1, True), (2, None), (float("nan"), True)])
    rates_df = outcomes.rate_by_band(df, "x", [0, 1, 2], "won")
    assert rates_df.collect() == [("0-1", 0, 0, None), ("1-2", 2, 1, 50)]
    assert outcomes.band_shares(df.limit(0), "x", [0, 1]).collect() == [
        ("0-1", 0, None)
    ]


def test_search_is_literal_and_ignores_only_case(table):
    names_df = table("name string", [("R. Élan",), ("Rx Elan",), ("Élan",), (None,)])
    matches_df = outcomes.search_rows(names_df, "name", ["r. ", "é", "%", ""])
    assert dict(matches_df.groupBy("search_text").count().collect()) == {
        "r. ": 1,
        "é": 1,
        "": 4,
    }


def test_approx_quartiles_are_within_rank_error_bound(spark, data_dir, records):
    for row in jobs.approx_numeric_quartiles(spark, data_dir).collect():
        values = records[row.column_name].dropna()
        assert (row.n, row["min"], row["max"]) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in {0.25: row.q1, 0.5: row.median, 0.75: row.q3}.items():
            assert (values < estimate).sum() <= (quantile + 0.001) * row.n + 1
            assert (values > estimate).sum() <= (1 - quantile + 0.001) * row.n + 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, records):
    estimates = jobs.approx_distinct_values(spark, data_dir).collect()
    assert {
        row.column_name: row.n_values for row in estimates
    } == records.count().to_dict()
    for row in estimates:
        assert row.n_distinct == pytest.approx(
            records[row.column_name].nunique(), rel=0.03
        )


def test_approx_distinct_ignores_duplicates_and_row_order(spark):
    unique_df = spark.range(30_000)
    duplicated_df = spark.range(60_000, 0, -1, numPartitions=3).selectExpr(
        "id % 30000 AS id"
    )
    assert (
        len(
            {
                profiling.approx_distinct(df).first().n_distinct
                for df in (unique_df, duplicated_df)
            }
        )
        == 1
    )


def test_profile_student_records_writes_all_reports(spark, messy_dir, tmp_path):
    jobs.profile_student_records(spark, messy_dir, str(tmp_path))
    reports = {path.stem: pd.read_csv(path) for path in tmp_path.glob("*.csv")}
    assert {name: len(report) for name, report in reports.items()} == {
        "overview": 34,
        "preview": 5,
        "missing_values": 33,
        "class_distribution": 2,
        "class_means": 12,
        "box_stats": 16,
        "correlation_matrix": 484,
        "label_correlations": 21,
        "numeric_summary": 26,
    }
    assert list(reports["class_means"]) == ["feature", "mean_class_0", "mean_class_1"]
    assert (tmp_path / "category_rates").is_dir()
