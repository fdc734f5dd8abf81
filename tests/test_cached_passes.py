import functools

import numpy as np
import pandas as pd
import pytest

from cohortkit.models import boosting, kmeans, logistic
from cohortkit.models.features import FeatureSpec
from cohortkit.models.forest import ForestLearner, ForestSettings
from cohortkit.operators.profiling import pooled_moments
from cohortkit.runtime import cached, collect_single_row

SPEC = FeatureSpec(("x",), ("kind",))
FIT_FUNCTIONS = {
    "logistic": logistic.LogisticLearner(SPEC, "y").fit,
    "forest": functools.partial(
        ForestLearner(SPEC, "y", "id").fit, candidate=ForestSettings(2, 2)
    ),
    "boosted": functools.partial(
        boosting.fit_boosted, features=SPEC, label="y", key="id", trees=5, depth=1
    ),
}


def examples(spark):
    columns = (
        "id % 17 AS x",
        "string(id % 3) AS kind",
        "int(id % 17 + id % 3 + id % 5 > 10) AS y",
    )
    return spark.range(0, 200, 1, 1).selectExpr("id", *columns)


def test_cached_points_moments_match_source_dataframe(table):
    values = np.random.default_rng(1).normal(0.5, 2, (50, 2)).tolist()
    df = table(
        "id bigint, x double, y double", [(n, *point) for n, point in enumerate(values)]
    )
    with kmeans.cached_points(df, "id", ["x", "y"]) as points:
        assert points.pooled_moments() == pytest.approx(
            collect_single_row(pooled_moments(df, ["x", "y"]))
        )


def test_logistic_fit_persists_single_rdd_while_iterating(spark, table, monkeypatch):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def converge_spy(blocks, fits):
        original_converge(blocks, fits)
        new_rdd_counts.append(len(get_cached_rdd_ids() - initial_rdd_ids))

    initial_rdd_ids = get_cached_rdd_ids()
    new_rdd_counts = []
    original_converge = logistic._converge
    monkeypatch.setattr(logistic, "_converge", converge_spy)
    train_df = table(
        "x double, label int", [(float(n), int(n % 3 == 0)) for n in range(30)]
    )
    logistic.LogisticLearner(FeatureSpec(("x",)), "label").fit(train_df)
    assert new_rdd_counts == [1]


@pytest.mark.parametrize("kind", FIT_FUNCTIONS)
def test_shared_cache_and_encoder_produce_identical_scores(spark, monkeypatch, kind):
    train_df = examples(spark)
    expected = FIT_FUNCTIONS[kind](train_df).transform(train_df).collect()
    encoder = SPEC.fit(train_df)
    monkeypatch.delattr(FeatureSpec, "fit_subsets")
    with cached(train_df):
        assert (
            FIT_FUNCTIONS[kind](train_df, encoder=encoder).transform(train_df).collect()
            == expected
        )
        assert train_df.storageLevel.useMemory


def test_boosting_passes_read_deserialized_cached_blocks(spark, monkeypatch):
    def grow_trunks_spy(blocks, *args):
        if blocks.is_cached:
            storage_levels.append(blocks.getStorageLevel())
        return original_grow_trunks(blocks, *args)

    storage_levels = []
    original_grow_trunks = boosting.grow_trunks
    monkeypatch.setattr(boosting, "grow_trunks", grow_trunks_spy)
    FIT_FUNCTIONS["boosted"](examples(spark))
    assert storage_levels and all(
        level.deserialized and level.useDisk for level in storage_levels
    )
