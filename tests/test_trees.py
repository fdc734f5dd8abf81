import pickle

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier

from cohortkit.models import boosting, branches, forest
from cohortkit.models.boosting import fit_boosted
from cohortkit.models.features import FeatureSpec
from cohortkit.models.forest import ForestLearner, ForestSettings
from cohortkit.models.store import load_model, save_model
from cohortkit.models.trials import TrainEvalSplit
from tests.brute_force import roc_area

SPEC = FeatureSpec(["x", "z"], ["kind"])
LEARNER = ForestLearner(SPEC, "y", "id")
EVEN_ODD_SPLIT = TrainEvalSplit("id % 2 = 0", "id % 2 = 1")


@pytest.fixture(scope="module")
def examples(spark):
    """Return a dataset that is not linearly separable. A third of the rows differ only in ID."""
    rng, n = np.random.default_rng(8), 9000
    pdf = pd.DataFrame(
        {"x": rng.random(n), "z": rng.random(n), "kind": rng.choice([*"abc"], n)}
    )
    pdf.iloc[::3] = pdf.iloc[0]
    pdf["y"] = (((pdf.x > 0.3) & (pdf.z > 0.4)) ^ (pdf.kind == "b")).astype(int)
    return spark.createDataFrame(pdf.assign(id=range(n)))


def scores(model, df):
    return model.transform(df).orderBy("id").toPandas()


def test_each_tree_uses_distinct_bootstrap_sample_of_all_rows(
    spark, examples, tmp_path, monkeypatch
):
    monkeypatch.setattr(forest, "TREES_PER_BATCH", 4)
    settings = ForestSettings(trees=9, max_depth=8)
    save_model(
        spark, LEARNER.fit(examples.repartition(3), settings), f"{tmp_path}/forest"
    )
    nodes_df = spark.read.parquet(f"{tmp_path}/forest/trees/*/data").select(
        "nodeData.*"
    )
    roots = nodes_df.where("id = 0").toPandas()
    assert (
        list(roots.rawCount) == pytest.approx([9000] * 9, rel=0.05)
        and roots.prediction.is_unique
    )

    predictions = scores(load_model(spark, f"{tmp_path}/forest"), examples)
    assert (predictions.prediction == predictions.y).mean() > 0.97
    assert predictions.score[::3].nunique() == 1
    assert list(predictions.score) == list(
        scores(LEARNER.fit(examples, settings), examples).score
    )


def test_high_cardinality_categories_are_not_merged(spark):
    df = spark.range(2000).selectExpr("id", "string(id % 200) AS kind", "id % 2 AS y")
    predictions = scores(
        ForestLearner(FeatureSpec(one_hot=["kind"]), "y", "id").fit(df), df
    )
    assert roc_area(predictions.y, predictions.score) > 0.99


def test_pruned_forest_matches_forest_trained_with_same_settings(examples, monkeypatch):
    monkeypatch.setattr(forest, "TREES_PER_BATCH", 3)
    candidates = [
        ForestSettings(3, max_depth=0),
        ForestSettings(6, 3),
        ForestSettings(6, 5, min_split=900),
    ]
    full_model = LEARNER.fit(examples, ForestSettings(trees=8, max_depth=7))
    pruned_means = np.stack(
        full_model.pruned_means(examples, ["id"], candidates)
        .orderBy("id")
        .toPandas()
        .means
    )
    for means, settings in zip(pruned_means.T, candidates, strict=True):
        assert means == pytest.approx(
            list(scores(LEARNER.fit(examples, settings), examples).score), abs=1e-9
        )
    with pytest.raises(ValueError, match="cannot be pruned"):
        full_model.pruned_means(examples, ["id"], [ForestSettings(trees=8)])


def test_node_below_min_split_is_not_split(examples):
    model = LEARNER.fit(examples, ForestSettings(2, max_depth=4, min_split=20_000))
    assert scores(model, examples).score.nunique() == 1


def test_forest_fits_on_single_row(examples):
    learner = ForestLearner(FeatureSpec(["z"]), "x", "id", regression=True)
    single_row_df = examples.where("id = 1")
    estimates = learner.fit(single_row_df).transform(examples.limit(5)).collect()
    assert {row.estimate for row in estimates} == {single_row_df.first().x}


def test_boosting_scores_are_unchanged_by_repartitioning_and_save_load(
    spark, examples, tmp_path
):
    baseline_model = fit_boosted(examples, SPEC, "y", "id", trees=3)
    repartitioned_model = fit_boosted(examples.repartition(3), SPEC, "y", "id", trees=3)
    save_model(spark, repartitioned_model, f"{tmp_path}/m")
    predictions = scores(load_model(spark, f"{tmp_path}/m"), examples)
    assert list(predictions.score) == pytest.approx(
        list(scores(baseline_model, examples).score)
    )


def test_deep_trees_stay_distributed_and_are_independent_of_subtree_threshold(
    spark, examples, tmp_path, monkeypatch
):
    noisy_df = examples.selectExpr(
        "id", "x", "z", "kind", "if(id % 7 = 0, 1 - y, y) AS y"
    )
    deep = ForestSettings(trees=3)
    shallow = ForestSettings(trees=3, max_depth=7, min_split=9)
    expected = list(scores(LEARNER.fit(noisy_df, shallow), noisy_df).score)
    monkeypatch.setattr(branches, "BRANCH_ROWS", 2000)
    monkeypatch.setattr(branches, "_BYTES_PER_TASK", 200_000)
    monkeypatch.setattr(forest, "_TASK_OVERHEAD_ROWS", 2000)
    model = LEARNER.fit(noisy_df, deep)
    assert max(map(len, model.trees)) < 100 and model.branches.count() > 2 * deep.trees

    save_model(spark, model, f"{tmp_path}/forest")
    pruned_df = load_model(spark, f"{tmp_path}/forest").pruned_means(
        noisy_df, ["id", "y"], [shallow, deep]
    )
    actual = pruned_df.orderBy("id").toPandas()
    shallow_scores, deep_scores = np.stack(actual.means).T
    assert shallow_scores == pytest.approx(expected, abs=1e-12)
    assert np.mean((deep_scores - actual.y) ** 2) < np.mean(
        (shallow_scores - actual.y) ** 2
    )


@pytest.fixture
def grown(monkeypatch):
    """Record every forest model trained during a test."""
    models, original_grow = [], ForestLearner._grow

    def spy_grow(*args):
        models.append(model := original_grow(*args))
        return model

    monkeypatch.setattr(ForestLearner, "_grow", spy_grow)
    return models


def test_trees_used_only_by_shallow_candidates_stay_shallow(
    examples, grown, monkeypatch
):
    monkeypatch.setattr(forest, "TREES_PER_BATCH", 2)
    deep = ForestSettings(2)
    shallow = ForestSettings(4, max_depth=2)
    (combined_results,) = LEARNER.try_out(examples, [EVEN_ODD_SPLIT], [deep, shallow])
    assert [tree["depth"].max() for tree in grown[0].trees[2:]] == [2, 2]
    assert {row.tree for row in grown[0].branches.select("tree").collect()} == {0, 1}
    assert LEARNER.try_out(examples, [EVEN_ODD_SPLIT], [shallow]) == [
        combined_results[1:]
    ]


def test_shallower_candidate_reuses_trained_forest(examples, grown):
    with LEARNER.prepared(examples, [EVEN_ODD_SPLIT]) as evaluate_candidates:
        trials = [
            evaluate_candidates([ForestSettings(3, depth)]) for depth in (2, 4, 2)
        ]
    assert [model.settings.depth for model in grown] == [2, 4]
    assert trials[0] == trials[2] != trials[1]


def test_boosting_matches_mllib_with_compact_row_encoding(examples, monkeypatch):
    serialized_sizes = []
    original_grow = boosting.grow_trunks

    def spy_grow_trunks(blocks, *args):
        serialized_sizes.append(blocks.map(pickle.dumps).map(len).sum())
        return original_grow(blocks, *args)

    monkeypatch.setattr(boosting, "grow_trunks", spy_grow_trunks)
    model = fit_boosted(examples, SPEC, "y", "id", trees=6)
    assert max(serialized_sizes) < 15 * 9000
    features_df = model.encoder.with_vector(examples).coalesce(1)
    expected = (
        GBTClassifier(labelCol="y", maxIter=6, maxDepth=3)
        .fit(features_df)
        .transform(features_df)
    )
    expected = [
        row.probability[1]
        for row in expected.orderBy("id").select("probability").collect()
    ]
    assert list(scores(model, examples).score) == pytest.approx(expected, abs=1e-9)
