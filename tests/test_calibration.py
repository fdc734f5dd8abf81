import numpy as np
import pandas as pd
import pytest

from cohortkit.operators import calibration
from cohortkit.plans import evaluation
from tests import brute_force

SCORED_SCHEMA = "label int, score double"


def test_platt_scaling_converges_even_for_steep_sigmoids(spark):
    rng = np.random.default_rng(2)
    probabilities = rng.random(4000)
    labels = (rng.random(4000) < probabilities).astype(int)
    models = {
        "usual": (labels, probabilities),
        "reversed": (labels, 1 - probabilities.round(1)),
        "crowded": (labels, 0.7 + probabilities * 1e-6),
        "separable": ((probabilities > 0.4).astype(int), probabilities),
    }
    model_pdfs = [
        pd.DataFrame({"model": m, "label": y, "score": s})
        for m, (y, s) in models.items()
    ]
    scores_df = spark.createDataFrame(pd.concat(model_pdfs))
    sigmoids_df = calibration.fit_sigmoids(scores_df, ["model"])
    for model, model_pdf in (
        calibration.apply_sigmoids(scores_df, sigmoids_df, ["model"])
        .toPandas()
        .groupby("model")
    ):
        expected = brute_force.platt(*models[model], model_pdf.score.to_numpy())
        assert model_pdf.platt.to_numpy() == pytest.approx(expected, abs=1e-7)


def test_sigmoid_fit_is_null_for_single_class_or_constant_score(table):
    scores_df = table(
        f"g int, {SCORED_SCHEMA}",
        [(1, 1, 0.2), (1, 1, 0.9), (None, 0, 0.4), (None, 1, 0.4)],
    )
    assert set(calibration.fit_sigmoids(scores_df, ["g"]).collect()) == {
        (1, 2, 0, None, None, None),
        (None, 1, 1, None, None, None),
    }


def test_isotonic_interpolates_between_blocks_and_clips_out_of_range(table):
    train_df = table(
        SCORED_SCHEMA, [(0, 0.2), (1, 0.4), (0, 0.5), (1, 0.55), (0, 0.6), (1, 0.8)]
    )
    blocks_df = calibration.fit_isotonic(train_df)
    assert blocks_df.orderBy("block").collect() == [
        (1, 0.2, 0.2, 1, 0, 0),
        (2, 0.4, 0.6, 4, 2, 0.5),
        (3, 0.8, 0.8, 1, 1, 1),
    ]
    expected = {0: 0, 0.2: 0, 0.3: 0.25, 0.4: 0.5, 0.6: 0.5, 0.75: 0.875, 0.8: 1, 1: 1}
    calibrated_df = calibration.apply_isotonic(
        table("score double", [(x,) for x in expected]), blocks_df
    )
    assert [
        row.isotonic for row in calibrated_df.orderBy("score").collect()
    ] == pytest.approx(list(expected.values()))


def test_logged_model_calibrations_match_brute_force(spark, data_dir):
    sigmoids = {
        row[0]: row for row in evaluation.platt_fit_scores(spark, data_dir).collect()
    }
    blocks = evaluation.isotonic_fit_scores(spark, data_dir).orderBy("block").collect()
    for model, model_pdf in brute_force.load_valid_scores(data_dir).groupby(
        "model_name"
    ):
        labels = model_pdf.label.to_numpy()
        scores = model_pdf.score.to_numpy()
        model_blocks = [tuple(row)[2:6] for row in blocks if row.model_name == model]
        assert model_blocks == brute_force.isotonic_blocks(labels, scores)
        if labels.all():
            assert sigmoids[model].slope is None
            continue
        calibrated = brute_force.platt(labels, scores, scores)
        coefficients = np.polyfit(scores, np.log(calibrated / (1 - calibrated)), 1)
        brier = np.mean((calibrated - labels) ** 2)
        assert tuple(sigmoids[model])[3:] == pytest.approx(
            (*coefficients, brier), rel=1e-8
        )


def test_calibrations_are_evaluated_on_held_out_fold(spark, messy_dir):
    expected = {}
    for model, model_pdf in brute_force.load_valid_scores(messy_dir).groupby(
        "model_name"
    ):
        model_pdf = brute_force.shuffled(model_pdf, "fold", ["label"], key="student_id")
        folds = [
            (model_pdf.label.to_numpy()[i::2], model_pdf.score.to_numpy()[i::2])
            for i in (0, 1)
        ]
        if any(len(set(column)) < 2 for fold in folds for column in fold):
            continue
        expected[model, "raw"] = np.mean((model_pdf.score - model_pdf.label) ** 2)
        for variant, calibrate in {
            "platt": brute_force.platt,
            "isotonic": brute_force.isotonic,
        }.items():
            errors = [
                calibrate(*train_fold, s) - y
                for (y, s), train_fold in zip(folds, reversed(folds))
            ]
            expected[model, variant] = np.mean(np.concatenate(errors) ** 2)
    comparison_rows = evaluation.compare_score_calibrations(spark, messy_dir).collect()
    assert {tuple(row)[:2]: row.brier for row in comparison_rows} == pytest.approx(
        expected, rel=1e-8
    )
    for row in comparison_rows:
        raw_brier = expected[row.model_name, "raw"]
        assert row.reduction_percent == pytest.approx(
            100 * (raw_brier - row.brier) / raw_brier, abs=1e-9
        )
