"""Evaluate tree models on held-out data against linear model baselines."""

import json

import numpy as np
import pandas as pd
import pytest
from cohortkit.plans import boosting
from cohortkit.plans.students import LABEL
from tests import brute_force
from tests.brute_force import f1, predict_placement_scores, roc_area


@pytest.fixture(scope="module")
def parts(graduates):
    return brute_force.split(graduates)


@pytest.fixture(scope="module")
def logistic_f1(parts):
    folds = brute_force.folds(parts[0], 3)
    return np.mean(
        [
            f1(val[LABEL], predict_placement_scores(train, val, 0.01))
            for train, val in folds
        ]
    )


def test_boosted_trees_are_scored_and_compared_to_logistic_baseline(
    spark, data_dir, parts, tmp_path, monkeypatch
):
    model_cache = []
    original_fit = boosting.fit_boosted

    def fit_once(*args):
        model_cache[:] = model_cache or [original_fit(*args)]
        return model_cache[0]

    monkeypatch.setattr(boosting, "fit_boosted", fit_once)
    train, validation = brute_force.split(parts[0], parts=4)
    labels = validation[LABEL].to_numpy()
    logistic_scores = predict_placement_scores(train, validation)
    boosted_pdf = (
        boosting.boosted_placement_scores(spark, data_dir)
        .orderBy("record_id")
        .toPandas()
    )
    assert list(boosted_pdf.record_id) == list(validation.record_id)
    assert (
        roc_area(labels, boosted_pdf.score) > roc_area(labels, logistic_scores) - 0.01
    )

    mcnemar = boosting.mcnemar_logistic_vs_boosted(spark, data_dir).first()
    correct_a = (logistic_scores > 0.5) == labels
    correct_b = boosted_pdf.prediction == labels
    assert (mcnemar.only_a, mcnemar.only_b) == (
        (correct_a & ~correct_b).sum(),
        (correct_b & ~correct_a).sum(),
    )
    assert mcnemar.accuracy_b == correct_b.mean()

    interval = boosting.bootstrap_logistic_vs_boosted(
        spark, data_dir, str(tmp_path)
    ).first()
    assert interval.cells == list(
        np.bincount(4 * labels + 2 * (logistic_scores > 0.5) + boosted_pdf.prediction)
    )
    assert interval.gap == pytest.approx(
        f1(labels, logistic_scores) - f1(labels, boosted_pdf.score)
    )
    assert interval.ci_low < interval.gap < interval.ci_high
    assert pd.read_csv(tmp_path / "gap_histogram.csv").n.agg(
        ["size", "sum"]
    ).tolist() == [30, 1000]
