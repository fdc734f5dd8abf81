import math
import pickle

import numpy as np
import pytest

from cohortkit.functions.hashing import random_words
from cohortkit.models import bins, boosting, branches, forest, trunks
from cohortkit.models.features import FeatureSpec
from cohortkit.models.forest import ForestLearner, ForestSettings
from cohortkit.models.nodes import SplitRule, descend, find_leaves, create_roots

NUM_ROWS = 40_000
RULE = SplitRule([1, 1, 1, 1, 3, 2], 4, depth=6, min_leaf=2, share=0.6)
SEEDS = random_words(np.array([5]), 2)[0]
LEARNER = ForestLearner(FeatureSpec(["x", "z", "w"]), "y", "id")


def make_block(classification=True):
    """Build a binned block with noisy binary or continuous labels and an all-zero label region."""
    rng = np.random.default_rng(3)
    codes = np.array(
        [rng.integers(0, num_bins, NUM_ROWS) for num_bins in (32, 32, 32, 7, 4, 3)],
        np.uint8,
    )
    labels = (codes[0] > 7) & (
        codes[1] + 9 * (codes[4] == 2) + rng.normal(0, 6, NUM_ROWS) > 18
    )
    labels = labels if classification else labels * rng.uniform(3, 9, NUM_ROWS)
    return bins.BinnedBlock(random_words(np.arange(NUM_ROWS), 1).ravel(), labels, codes)


def parallelize_block(spark, block):
    halves = [
        bins.BinnedBlock(*(array[..., start::2].copy() for array in block))
        for start in (0, 1)
    ]
    return spark.sparkContext.parallelize(halves, 2).map(lambda half: half)


def grow_reference_tree(block, seed):
    """Grow a reference tree by aggregating each node's rows, without histogram subtraction."""
    (codes, weights, labels), tree = forest._bootstrap(block, seed), create_roots(
        np.array([seed])
    )
    sampled_rows, frontier = np.flatnonzero(weights), np.array([0])
    while len(frontier):
        node_ids = descend(
            tree, codes, sampled_rows, np.zeros(len(sampled_rows), int), RULE.depth
        )
        rows = [sampled_rows[node_ids == node] for node in frontier]
        sampled_bins = RULE.drawn_bins(tree[frontier])
        num_nodes = len(tree)
        bin_sums = RULE.bin_sums(
            sampled_bins,
            codes,
            np.concatenate(rows),
            np.array([*map(len, rows)]),
            weights,
            labels,
        )
        tree = RULE.split(tree, frontier, sampled_bins, bin_sums)
        frontier = num_nodes + np.flatnonzero(RULE.may_split(tree[num_nodes:]))
    return tree


def make_grid_df(spark):
    columns = "id % 20 AS x", "id div 20 % 20 AS z", "id div 400 AS w"
    return spark.range(8000).selectExpr(
        "id", *columns, "int(id % 20 + id div 400 > 19) AS y"
    )


def test_deep_tree_scores_are_shuffled_per_leaf_not_per_row(spark, monkeypatch):
    df = make_grid_df(spark)
    candidates = [ForestSettings(2, depth) for depth in (3, 5, 8, 12, 15, 20)]
    model = LEARNER.fit(df, candidates[-1])
    shuffle_bytes = []

    def spy_in_groups(rdd, *args):
        shuffle_bytes.append(rdd.map(pickle.dumps).map(len).sum())
        return trunks.in_groups(rdd, *args)

    monkeypatch.setattr(branches, "in_groups", spy_in_groups)
    actual = (
        model.pruned_means(df, ["id"], [*candidates, ForestSettings(1, 5)])
        .orderBy("id")
        .collect()
    )
    assert shuffle_bytes[-1] < 16 * 8000 * 2
    expected = (
        LEARNER.fit(df, ForestSettings(1, 5)).transform(df).orderBy("id").collect()
    )
    assert [row.means[-1] for row in actual] == [row.score for row in expected]


@pytest.mark.parametrize(
    ("classes", "collected"), [(True, 1 << 20), (True, 2000), (False, 1)]
)
def test_histogram_subtraction_matches_reference_trees(
    spark, monkeypatch, classes, collected
):
    block = make_block(classes)
    row_fractions = []
    partial_sums = trunks._partial_sums

    def spy_partial_sums(*args):
        for state in args[-1].values():
            if len(counts := state.tree["rawCount"]) > 1:
                row_fractions.append(
                    counts[trunks._get_nodes_to_aggregate(state, RULE)].sum()
                    / counts[0]
                )
        return partial_sums(*args)

    monkeypatch.setattr(trunks, "_partial_sums", spy_partial_sums)
    monkeypatch.setattr(trunks, "_COLLECTED_SUMS", collected)
    trees = trunks.grow_trunks(
        parallelize_block(spark, block), forest._bootstrap, RULE, SEEDS
    )
    assert max(row_fractions) <= 0.5
    for tree, seed in zip(trees, SEEDS, strict=True):
        expected = grow_reference_tree(block, seed)[1:]
        fields = ["column", "rightBins", "leftChild", "rawCount"]
        assert tree[fields][1:].tolist() == expected[fields].tolist()
        assert tree["prediction"][1:] == pytest.approx(
            expected["prediction"], rel=1e-10, abs=0
        )
        expected_leaves = descend(
            tree, block.codes, np.arange(NUM_ROWS), np.zeros(NUM_ROWS, int), RULE.depth
        )
        assert np.array_equal(find_leaves(tree, block.codes), expected_leaves)


def test_fit_does_not_recache_cached_input(spark, monkeypatch):
    cached_flags = []
    fit_subsets = FeatureSpec.fit_subsets

    def spy_fit_subsets(spec, tagged_df, subsets):
        cached_flags.append(tagged_df.is_cached)
        return fit_subsets(spec, tagged_df, subsets)

    monkeypatch.setattr(FeatureSpec, "fit_subsets", spy_fit_subsets)
    df = make_grid_df(spark)
    settings = ForestSettings(1, 2)
    uncached_model = LEARNER.fit(df, settings)
    cached_model = LEARNER.fit(df.cache(), settings)
    assert cached_flags == [True, False] and df.storageLevel.useMemory
    df.unpersist()
    assert uncached_model.trees[0].tolist() == cached_model.trees[0].tolist()


@pytest.mark.parametrize(
    ("labels", "size"), [([0, 1, 1], 1), ([0, 1, 0.5], 8), ([0, 1, math.inf], 8)]
)
def test_class_labels_are_stored_as_single_bytes(labels, size):
    block = bins._unpack_block(
        [np.arange(3).tobytes(), np.array(labels, float).tobytes(), bytes(3)]
    )
    assert block.labels.tolist() == labels and block.labels.itemsize == size


def test_boosting_runs_one_spark_job_per_tree_level(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "boosting passes")
    try:
        boosting._boost(
            parallelize_block(spark, make_block()),
            SplitRule(RULE.features_per_column, 4, 1),
            9,
            0.1,
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("boosting passes")) == 9
