import numpy as np
import pandas as pd
import pytest

from cohortkit.operators import metrics, paired
from cohortkit.plans import evaluation
from tests import brute_force

SCORED_SCHEMA = "label int, score double"


def test_classification_metrics_treat_one_as_positive_class(table):
    counts = {(0, 0.5): 2925, (0, 0.9): 504, (1, 0.1): 302, (1, 0.51): 6269}
    df = table(
        SCORED_SCHEMA, [outcome for outcome, n in counts.items() for _ in range(n)]
    )
    assert list(metrics.classification_metrics(df).first()) == pytest.approx(
        [10_000, 2925, 504, 302, 6269, 0.9194, 0.925586889, 0.954040481, 0.939598321]
    )


def test_log_loss_is_finite_and_calibration_bins_are_right_closed(table):
    df = table(SCORED_SCHEMA, [(1, 0.0), (0, 1.0), (0, 0.1), (1, 0.3), (1, 0.1 + 0.2)])
    losses = metrics.probability_losses(df.limit(2)).first()
    assert losses.log_loss == pytest.approx(52 * np.log(2))
    bins_df = metrics.reliability_curve(df).select("bin", "n")
    assert dict(bins_df.collect()) == {0: 2, 2: 1, 3: 1, 9: 1}


def test_r2_is_null_for_constant_target(table):
    df = table("actual double, estimate double", [(0.1, 1.1), (0.1, -0.9), (0.1, 1.1)])
    assert metrics.regression_metrics(df).first() == (3, 1, 1, 1, None)


def compute_exact_aucs(labels, scores):
    return brute_force.roc_area(labels, scores), brute_force.average_precision(
        labels, scores
    )


def test_approx_aucs_are_close_to_exact_for_logged_models(spark, data_dir):
    scores = brute_force.load_valid_scores(data_dir)
    for row in evaluation.approx_ranking_areas(spark, data_dir).collect():
        model_scores = scores[scores.model_name == row.model_name]
        assert (row.positives, row.negatives) == (
            model_scores.label.sum(),
            (1 - model_scores.label).sum(),
        )
        if row.negatives:
            assert row[3:] == pytest.approx(
                compute_exact_aucs(model_scores.label, model_scores.score), abs=0.004
            )


def test_mcnemar_on_known_counts(table):
    cells = [
        [5, 100, 7, 0, 0, 100, 17, 5],
        [5, 0, 0, 1, 1, 0, 0, 5],
        [0, 9000, 0, 0, 0, 0, 0, 0],
    ]
    result = paired.mcnemar(
        table("n bigint, cells array<bigint>", [(sum(c), c) for c in cells])
    )
    assert [tuple(row)[-4:] for row in result.collect()] == [
        pytest.approx((117, 107, 0.361607143, 0.547615022)),
        (0, 0, 0, 1),
        (9000, 0, 8999**2 / 9000, 0),
    ]


def test_swapping_models_negates_confidence_interval(spark):
    df = spark.range(4000).selectExpr(
        "id % 2 y", "int(id % 9 > 0) * y a", "id div 3 % 2 b"
    )
    original, swapped = (
        paired.paired_bootstrap(paired.count_contingency_cells(df, "y", *order)).first()
        for order in ("ab", "ba")
    )
    assert original.gap == -swapped.gap > 0
    assert original.ci_low == pytest.approx(-swapped.ci_high, abs=0.003)


def load_paired_scores(data_dir):
    scores = brute_force.load_valid_scores(data_dir)
    pairs = scores.merge(scores, on=["student_id", "label"], suffixes=("_a", "_b"))
    ordered_pairs = pairs.query("model_name_a < model_name_b")
    return dict(list(ordered_pairs.groupby(["model_name_a", "model_name_b"])))


def test_mcnemar_uses_students_scored_by_both_models(spark, messy_dir):
    expected = {}
    for pair, pdf in load_paired_scores(messy_dir).items():
        a_correct = (pdf.score_a > 0.5) == pdf.label
        b_correct = (pdf.score_b > 0.5) == pdf.label
        expected[pair] = (
            len(pdf),
            (a_correct & ~b_correct).sum(),
            (b_correct & ~a_correct).sum(),
        )
    result = evaluation.mcnemar_model_pairs(spark, messy_dir).collect()
    assert {tuple(row)[:2]: tuple(row)[2:5] for row in result} == expected


def test_bootstrap_intervals_match_row_level_resampling(spark, data_dir):
    pairs = load_paired_scores(data_dir)
    rng = np.random.default_rng(0)
    intervals = evaluation.bootstrap_model_pairs(spark, data_dir).collect()
    assert sorted(intervals) == sorted(
        evaluation.bootstrap_model_pairs(spark, data_dir).collect()
    )
    assert {tuple(row)[:2] for row in intervals} == set(pairs)
    for row in intervals:
        y, a, b = (
            pairs[row.model_a, row.model_b][["label", "score_a", "score_b"]]
            .to_numpy()
            .T
        )
        resamples = rng.integers(row.n, size=(2000, row.n))
        f1_diffs = np.array(
            [brute_force.f1(y[i], a[i]) - brute_force.f1(y[i], b[i]) for i in resamples]
        )
        assert (row.f1_a, row.f1_b) == pytest.approx(
            (brute_force.f1(y, a), brute_force.f1(y, b))
        )
        assert abs(row.mean_gap - f1_diffs.mean()) <= 0.2 * f1_diffs.std()
        assert (
            np.quantile(f1_diffs, 0.005) <= row.ci_low <= np.quantile(f1_diffs, 0.055)
        )
        assert (
            np.quantile(f1_diffs, 0.945) <= row.ci_high <= np.quantile(f1_diffs, 0.995)
        )
