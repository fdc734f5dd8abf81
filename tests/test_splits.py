import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cohortkit.operators import splits
from cohortkit.operators.bootstrap import bootstrap_means, bootstrap_weights
from cohortkit.plans.splitting import (
    bootstrap_replicate_means,
    split_three_way_manifest,
)
from cohortkit.sources.outputs import OutputFolder
from cohortkit.sources.tables import load
from tests import brute_force


@given(
    st.dictionaries(st.none() | st.integers(), st.integers(1, 10**13), min_size=1),
    st.integers(0, 100),
)
def test_class_quotas_sum_to_target_and_are_proportional_within_one_row(
    class_sizes, percent
):
    quotas = splits.class_quotas(class_sizes, percent / 100)
    total = sum(class_sizes.values())
    target_count = -(-percent * total // 100)
    assert sum(quotas.values()) == target_count
    assert all(
        abs(quotas[c] * total - target_count * size) < total
        for c, size in class_sizes.items()
    )


def test_stratified_three_way_split_has_exact_sizes(spark):
    df = spark.range(50_000).selectExpr("id", "int(id % 4 = 0) AS y")
    counts_df = (
        splits.three_way_split(df, "id", stratify="y").groupBy("split", "y").count()
    )
    assert {(split, y): n for split, y, n in counts_df.collect()} == {
        (split, y): size * (1 if y else 3) // 4
        for split, size in {
            "train": 30_000,
            "validation": 10_000,
            "test": 10_000,
        }.items()
        for y in (0, 1)
    }


def test_hash_cutoff_is_found_across_multiple_scans(spark, monkeypatch):
    monkeypatch.setattr(splits, "_DIGITS_PER_SCAN", 1)
    monkeypatch.setattr(splits, "_LISTED_DIGESTS", 3)
    test_df = splits.train_test_split(spark.range(2001).repartition(5), "id").where(
        "split = 'test'"
    )
    expected_ids = (
        brute_force.hash_keys(pd.Series(range(2001)), "split").sort_values().index[:401]
    )
    assert {row.id for row in test_df.collect()} == set(expected_ids)


def test_split_adds_no_shuffle(spark, capsys):
    splits.train_test_split(spark.range(100), "id").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_rows_with_same_key_are_assigned_to_same_split(spark):
    df = spark.range(300).selectExpr("if(id < 100, 0, id % 10) AS student")
    counts_df = (
        splits.train_test_split(df, "student", repeated_keys=True)
        .distinct()
        .groupBy("split")
        .count()
    )
    assert dict(counts_df.collect()) == {"train": 8, "test": 2}


@pytest.mark.parametrize(
    ("n", "expected"), [(0, []), (1, ["test"]), (2, ["test", "validation"])]
)
def test_three_way_split_handles_empty_and_tiny_inputs(spark, n, expected):
    split_df = splits.three_way_split(spark.range(n), "id")
    assert sorted(row.split for row in split_df.collect()) == expected


def test_stratified_folds_preserve_class_ratio_when_evenly_divisible(spark):
    df = spark.range(40_000).selectExpr("id", "int(id < 26285) AS y")
    balance = splits.fold_balance(
        splits.assign_folds(df, "id", stratify="y"), "y"
    ).collect()
    assert {row.fold: row.positive_share for row in balance} == dict.fromkeys(
        [None, 1, 2, 3, 4, 5], 0.657125
    )


def test_saved_manifest_reproduces_splits(spark, messy_dir, tmp_path):
    expected_df = split_three_way_manifest(spark, messy_dir, str(tmp_path))
    manifest_df = OutputFolder(spark, str(tmp_path)).read("split_manifest")
    actual_df = splits.apply_manifest(
        load(spark, messy_dir, "graduates"), manifest_df, "record_id"
    )
    assert sorted(actual_df.select(expected_df.columns).collect()) == sorted(
        expected_df.collect()
    )


def test_bootstrap_replicates_match_expected_sampling_distribution(
    spark, data_dir, graduates
):
    replicates = bootstrap_replicate_means(spark, data_dir).toPandas()
    n = len(graduates)
    assert list(replicates.replicate) == list(range(1, 1001))
    assert (replicates.draws - n).abs().max() < 6 * np.sqrt(n)
    assert replicates.distinct_rows.mean() == pytest.approx(
        n * (1 - (1 - 1 / n) ** n), rel=0.002
    )
    means = replicates[["placement_rate", "mean_salary"]].to_numpy()
    values = graduates[["placement_status", "salary_package"]].to_numpy()
    standard_errors = values.std(axis=0) / np.sqrt(n)
    assert (
        np.abs(means.mean(axis=0) - values.mean(axis=0)) < 0.15 * standard_errors
    ).all()
    assert means.std(axis=0) == pytest.approx(standard_errors, rel=0.1)
    assert np.corrcoef(means.T)[0, 1] == pytest.approx(
        np.corrcoef(values.T)[0, 1], abs=0.05
    )


def test_bootstrap_means_are_independent_of_partitioning_and_skip_nulls(spark):
    df = spark.range(500).selectExpr("id", "if(id % 2 = 0, 3, NULL) AS x")
    first, second = (
        bootstrap_means(df.repartition(n), "id", ["x"], 7).collect() for n in (1, 5)
    )
    assert first == second
    assert {row.x for row in first} == {3}


def test_bootstrap_weights_are_poisson(spark):
    weighted_df = bootstrap_weights(spark.range(2000), "id", 50)
    weight_counts = dict(weighted_df.groupBy("weight").count().collect())
    frequencies = [weight_counts[weight] / 100_000 for weight in (1, 2, 3)]
    assert frequencies == pytest.approx(np.exp(-1) / np.array([1, 2, 6]), abs=0.005)


def test_bootstrap_weights_and_means_are_consistent(spark):
    df = spark.range(300).selectExpr("id", "sin(id) AS x")
    weighted_df = bootstrap_weights(df, "id", 7).selectExpr(
        "replicate", "weight", "weight * x"
    )
    expected = {
        row[0]: row[3] / row[2]
        for row in weighted_df.groupBy("replicate").sum().collect()
    }
    means_df = bootstrap_means(df, "id", ["x"], 7).select("replicate", "x")
    assert dict(means_df.collect()) == pytest.approx(expected)
