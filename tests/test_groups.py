import numpy as np
import pandas as pd
import pytest

from cohortkit import runtime
from cohortkit.operators.groups import join_group_summary, running_totals
from cohortkit.operators.quantiles import MEDIAN, QUARTILES, column_medians, quantiles
from cohortkit.operators.subsets import MEMBERSHIP, membership_mask


@pytest.fixture(params=["broadcast", "shuffled"])
def summary_size(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(runtime, "LOCAL_ROWS", 1)
    return request.param


@pytest.fixture(scope="module")
def awkward():
    """Return skewed data: values fall into few buckets and one group holds a third of the rows."""
    rng, n = np.random.default_rng(1), 3001
    return pd.DataFrame(
        {
            "group": np.where(rng.random(n) < 1 / 3, 0, rng.integers(1, 40, n)),
            "ids": 2.0**52 + rng.permutation(n),
            "crowded": 1 + rng.integers(0, 5000, n) * 2.0**-52,
            "any size": rng.choice([-1, 1], n) * 10 ** rng.uniform(-300, 300, n),
            "mostly.zero": np.where(rng.random(n) < 0.6, -0.0, rng.normal(size=n)),
            "gaps": np.where(rng.random(n) < 0.3, np.nan, rng.integers(0, 4, n)),
        }
    )


def test_summary_join_is_null_safe_and_salted_only_when_shuffled(
    table, summary_size, capsys
):
    df = table(
        "key string, x int", [("a", 1), ("a", 2), (None, 3), ("lost", 4)]
    ).repartition(3)
    summary_df = table(
        "key string, y int", [("a", 10), (None, 30), ("idle", 0)]
    ).repartition(2)
    joined_df = join_group_summary(df, summary_df, ["key"])
    assert joined_df.orderBy("x").collect() == [
        ("a", 1, 10),
        ("a", 2, 10),
        (None, 3, 30),
    ]
    joined_df.explain()
    assert ("_salt" in capsys.readouterr().out) == (summary_size == "shuffled")


@pytest.mark.parametrize(("groups", "by"), [(["a", None], ["g"]), (["a"], [])])
def test_running_totals_accumulate_across_buckets(table, groups, by):
    rows = [(group, x // 4, x, x * x) for group in groups for x in (0, 1, 2, 9, 10, 17)]
    df = table("g string, bucket int, x int, v bigint", rows).repartition(4)
    result = running_totals(df, by, "bucket", "x", ["v"], previous=True)
    totals = result.orderBy("g", "x").collect()
    assert [row.v_before for row in totals] == [0, 0, 1, 5, 86, 186] * len(groups)
    assert [row.v_previous for row in totals] == [None, 0, 1, 4, 81, 100] * len(groups)
    assert {row.v_total for row in totals} == {475}


def test_quantiles_are_exact_on_skewed_data(spark, awkward, summary_size):
    columns = list(awkward.columns[1:])
    result = quantiles(
        spark.createDataFrame(awkward), columns, QUARTILES, ["group"]
    ).collect()
    assert len(result) == 40 * len(columns)
    for row in result:
        values = awkward.loc[
            awkward["group"] == row.group, columns[row.column_index]
        ].dropna()
        expected = np.quantile(values, list(QUARTILES.values()))
        assert row.n == len(values)
        assert [row.q1, row.median, row.q3] == pytest.approx(expected, rel=3e-16, abs=0)


def test_computes_per_subset_medians_in_one_call(spark, awkward):
    conditions = ["group < 10", "group != 3", "group > 99"]
    df = spark.createDataFrame(awkward)
    membership_df = df.selectExpr("*", f"{membership_mask(conditions)} AS {MEMBERSHIP}")
    result = quantiles(membership_df, ["gaps", "ids"], MEDIAN, subsets=3)
    assert {(row.column_index, row.subset): row.median for row in result.collect()} == {
        (index, subset): awkward.query(conditions[subset])[name].median()
        for index, name in enumerate(["gaps", "ids"])
        for subset in (0, 1)
    }


def test_approx_quantiles_respect_rank_error_with_exact_min_and_max(spark, awkward):
    probabilities = {"least": 0, "median": 0.5, "most": 1}
    ids = awkward[["ids"]] - 2.0**52 + 100_000
    (row,) = quantiles(
        spark.createDataFrame(ids), ["ids"], probabilities, rank_error=0.01
    ).collect()
    assert (row.least, row.most) == (100_000, 103_000)
    assert abs(row.median - 101_500) <= 30


def test_medians_handle_even_counts_integers_and_empty_columns(table):
    df = table("a int, b double", [(1, None), (2, float("nan")), (None, None)])
    assert column_medians(df, ["a", "b"]) == {"a": 1.5, "b": None}
    assert column_medians(df.limit(0), ["a"]) == {"a": None}
