"""Check the logistic regression jobs against an in-memory reference implementation."""

import json

import numpy as np
import pytest

from cohortkit.models.store import load_model
from cohortkit.plans import placement, validation
from cohortkit.plans.forms import score_form_requests
from cohortkit.plans.students import LABEL, NUMERIC_FEATURES
from cohortkit.sources.outputs import OutputFolder
from tests import brute_force
from tests.brute_force import accuracy, f1, predict_placement_scores


@pytest.fixture(scope="module")
def train(messy_graduates):
    return brute_force.split(messy_graduates)[0]


@pytest.fixture(scope="module")
def held_out(messy_graduates, train):
    test_pdf = brute_force.split(messy_graduates)[1]
    return test_pdf.assign(score=predict_placement_scores(train, test_pdf))


def fold_scores(splits, metric, c=1.0):
    return [
        metric(val_pdf[LABEL], predict_placement_scores(train_pdf, val_pdf, c))
        for train_pdf, val_pdf in splits
    ]


def expected_curve_point(splits, c=1.0):
    train_scores = fold_scores(
        [(train_pdf, train_pdf) for train_pdf, _ in splits], accuracy, c
    )
    val_scores = fold_scores(splits, accuracy, c)
    return pytest.approx(
        (
            np.mean(train_scores),
            np.std(train_scores),
            np.mean(val_scores),
            np.std(val_scores),
        )
    )


def test_holdout_scores(spark, messy_dir, held_out):
    scores = (
        placement.logistic_placement_scores(spark, messy_dir)
        .orderBy("record_id")
        .toPandas()
    )
    assert list(scores.record_id) == list(held_out.record_id)
    assert list(scores.score) == pytest.approx(list(held_out.score), abs=1e-4)
    assert list(scores.prediction) == list(held_out.score > 0.5)


def test_classification_report(spark, messy_dir, train, held_out):
    report = placement.holdout_classification_report(spark, messy_dir).first()
    labels_and_scores = held_out[LABEL], held_out.score
    assert (report.n_train, report.n_test) == (len(train), len(held_out))
    assert (report.accuracy, report.f1, report.roc_auc) == pytest.approx(
        (
            accuracy(*labels_and_scores),
            f1(*labels_and_scores),
            brute_force.roc_area(*labels_and_scores),
        )
    )


def test_roc_report(spark, messy_dir, held_out, tmp_path):
    report = placement.holdout_roc_report(spark, messy_dir, str(tmp_path)).first()
    rates = {
        t: (held_out.score >= t).groupby(held_out[LABEL]).mean() for t in held_out.score
    }
    best_threshold = max(
        rates,
        key=lambda threshold: (rates[threshold][1] - rates[threshold][0], threshold),
    )
    operating_point = (report.threshold, report.fpr, report.tpr)
    assert operating_point == pytest.approx(
        (best_threshold, *rates[best_threshold]), abs=1e-4
    )
    assert report.tp == ((held_out.score > 0.5) & (held_out[LABEL] == 1)).sum()
    curve = (
        OutputFolder(spark, str(tmp_path))
        .read("roc_curve")
        .orderBy("tp", "fp")
        .toPandas()
    )
    assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(report.roc_auc)


def test_precision_recall_report(spark, messy_dir, held_out, tmp_path):
    report = placement.holdout_precision_recall_report(
        spark, messy_dir, str(tmp_path)
    ).first()
    labels, scores = held_out[LABEL], held_out.score
    assert report.average_precision == pytest.approx(
        brute_force.average_precision(labels, scores)
    )
    assert report.best_f1 == pytest.approx(
        max(f1(labels, scores >= threshold) for threshold in scores)
    )
    curve_df = OutputFolder(spark, str(tmp_path)).read("precision_recall_curve")
    points = curve_df.orderBy("tp", "fp").toPandas()
    assert np.trapezoid(points.precision, points.recall) == pytest.approx(report.pr_auc)


def test_scaler_comparison(spark, messy_dir, messy_graduates, tmp_path):
    columns = list(NUMERIC_FEATURES)
    train, test = brute_force.split(messy_graduates.dropna(subset=columns))
    x_train = train[columns].to_numpy()
    x_test = test[columns].to_numpy()
    expected = []
    for scale in (1, x_train.std(axis=0), np.ptp(x_train, axis=0)):
        scores = brute_force.logistic(
            x_train / scale, train[LABEL].to_numpy(), x_test / scale
        )
        expected.append(accuracy(test[LABEL], scores))
    result = placement.compare_feature_scalers(
        spark, messy_dir, str(tmp_path)
    ).toPandas()
    assert list(result.accuracy) == pytest.approx(expected)
    assert list(result.index[result.is_selected]) == [np.argmax(expected)]
    saved_model = load_model(spark, OutputFolder(spark, str(tmp_path)).current("model"))
    assert saved_model.encoder.scaling == result.scaling[np.argmax(expected)]


@pytest.mark.parametrize(
    ("absent", "message"), [([LABEL], LABEL), (NUMERIC_FEATURES, "no feature columns")]
)
def test_scaler_comparison_raises_on_missing_columns(
    spark, messy_graduates, tmp_path, absent, message
):
    messy_graduates.drop(columns=list(absent)).to_parquet(
        tmp_path / "graduates.parquet"
    )
    with pytest.raises(ValueError, match=message):
        placement.compare_feature_scalers(spark, str(tmp_path))


def test_unstratified_cross_validation(spark, messy_dir, train, held_out, tmp_path):
    expected = fold_scores(
        [*brute_force.folds(train, 5, first=()), (train, held_out)], accuracy
    )
    result = validation.cross_validate_placement(
        spark, messy_dir, str(tmp_path)
    ).toPandas()
    assert list(result.accuracy) == pytest.approx(expected)
    assert result.cv_std[5] == pytest.approx(np.std(expected[:5]))
    sizes = json.loads((tmp_path / "results.json").read_text())["split_sizes"]
    assert (sizes["train"] + sizes["validation"], sizes["test"]) == (
        len(train),
        len(held_out),
    )


def test_stratified_cross_validation(spark, messy_dir, train):
    folds = brute_force.folds(train, 5)
    result = validation.stratified_cross_validation(spark, messy_dir).toPandas()
    assert list(result.accuracy) == pytest.approx(fold_scores(folds, accuracy))
    assert list(result.positives) == [val_pdf[LABEL].sum() for _, val_pdf in folds]
    assert result.overall_share[0] == train[LABEL].mean()


def test_grid_search_refits_best_model(spark, messy_dir, train, held_out, tmp_path):
    result = validation.logistic_grid_search(spark, messy_dir, str(tmp_path)).collect()
    for row in result:
        assert row[2:5] == pytest.approx(
            fold_scores(brute_force.folds(train, 3), f1, row.c)
        )
    (best,) = (row for row in result if row.is_best)
    assert best == max(result, key=lambda row: row.mean_f1)
    model = load_model(spark, OutputFolder(spark, str(tmp_path)).current("model"))
    scores = (
        model.transform(spark.createDataFrame(held_out.drop(columns="score")))
        .toPandas()
        .score
    )
    assert list(scores) == pytest.approx(
        predict_placement_scores(train, held_out, best.c), abs=1e-4
    )


def test_nested_cross_validation(spark, messy_dir, messy_graduates):
    outer_folds = brute_force.folds(messy_graduates, 5)
    result = validation.nested_cross_validation(spark, messy_dir).collect()
    assert [row.outer_fold for row in result if row.is_best] == [1, 2, 3, 4, 5]
    for row in result:
        outer_split = outer_folds[row.outer_fold - 1]
        inner_folds = brute_force.folds(outer_split[0], 3, "inner")
        assert row.inner_f1 == pytest.approx(
            np.mean(fold_scores(inner_folds, f1, row.c))
        )
        assert row.outer_f1 == (
            fold_scores([outer_split], f1, row.c)[0] if row.is_best else None
        )


def test_learning_curve(spark, messy_dir, train):
    folds = brute_force.folds(train, 5)
    result = validation.placement_learning_curve(spark, messy_dir).collect()
    sizes = [len(folds[0][0]) * numerator // 40 for numerator in (4, 13, 22, 31, 40)]
    assert [row.n_fit for row in result] == sizes
    for row in result:
        splits = [
            (brute_force.shuffled(train_pdf, "curve").head(row.n_fit), val_pdf)
            for train_pdf, val_pdf in folds
        ]
        assert row[2:] == expected_curve_point(splits)


def test_validation_curve(spark, messy_dir, train):
    result = validation.placement_validation_curve(spark, messy_dir).collect()
    assert [row.c for row in result] == [0.001, 0.01, 0.1, 1, 10, 100]
    for row in result:
        assert row[2:] == expected_curve_point(brute_force.folds(train, 5), row.c)
