import json

import numpy as np
import pandas as pd
import pytest

from cohortkit.models import categories, linear, regression
from cohortkit.models.features import FeatureSpec
from cohortkit.models.lines import fit_lines, line_moments
from cohortkit.models.logistic import LogisticLearner, LogisticSettings
from cohortkit.models.store import load_model, save_model
from cohortkit.models.trials import TrainEvalSplit
from tests import brute_force

SPEC = FeatureSpec(["x", "noise"], ["kind"])


@pytest.fixture(params=["narrow", "wide"])
def vocabulary(request, monkeypatch):
    if request.param == "wide":
        monkeypatch.setattr(linear, "DENSE_VALUES", 0)


@pytest.fixture(scope="module")
def examples():
    rng, n = np.random.default_rng(4), 400
    pdf = pd.DataFrame({"x": rng.normal(5, 2, n), "noise": rng.random(n)})
    pdf["kind"] = rng.choice(["a", "b", "c"], n)
    pdf["amount"] = 3 * pdf.x + 4 * (pdf.kind == "b") + rng.normal(0, 3, n)
    pdf["won"] = (pdf.amount > 17).astype(int)
    return pdf


@pytest.fixture(scope="module")
def design(examples):
    scaled = brute_force.z_scores(examples, examples, SPEC.numeric)
    return np.column_stack([scaled, pd.get_dummies(examples.kind)])


def test_each_penalty_satisfies_optimality_conditions(
    spark, examples, design, vocabulary
):
    penalties = {
        "plain": regression.ols(),
        "ridge": regression.ridge(50),
        "lasso": regression.lasso(0.3),
        "net": regression.elastic_net(0.3, 0.5),
    }
    df = spark.createDataFrame(examples)
    models = regression.fit_regressions(df, SPEC, "amount", penalties)
    for name, penalty in penalties.items():
        weights = np.array(models[name].weights)
        residuals = (
            examples.amount.to_numpy() - design @ weights - models[name].intercept
        )
        neg_gradient = (
            residuals @ design / len(design) - penalty.l2_for(len(design)) * weights
        )
        assert residuals.mean() == pytest.approx(0, abs=1e-4)
        nonzero = weights != 0
        assert neg_gradient[nonzero] == pytest.approx(
            penalty.l1 * np.sign(weights[nonzero]), abs=1e-3
        )
        assert (np.abs(neg_gradient) <= penalty.l1 + 1e-3).all()
    assert models["lasso"].weights[1] == 0


def test_least_squares_finds_minimum_norm_solution_with_high_cardinality(
    spark, examples
):
    rng = np.random.default_rng(2)
    pdf = examples.sample(1500, replace=True, random_state=rng).reset_index(drop=True)
    pdf["college"] = [f"c{number}" for number in rng.zipf(1.1, 1500) % 330]
    train = pdf[:1000]
    spec = FeatureSpec(["x"], ["college", "kind"])
    train_columns = pd.get_dummies(train[spec.one_hot]).columns
    assert 250 < train.college.nunique() < pdf.college.nunique()
    indicators = pd.get_dummies(pdf[spec.one_hot])[train_columns]
    x = np.column_stack([brute_force.z_scores(train, pdf, ["x"]), indicators])
    penalties = {"plain": regression.ols(), "ridge": regression.ridge(1)}
    models = regression.fit_regressions(
        spark.createDataFrame(train).coalesce(1), spec, "amount", penalties
    )
    for name, penalty in penalties.items():
        predictions = (
            models[name].transform(spark.createDataFrame(pdf)).toPandas().estimate
        )
        expected = brute_force.predict_least_squares(
            x[:1000], train.amount, x, penalty.ridge
        )
        assert list(predictions) == pytest.approx(expected, abs=1e-5)


def test_regression_raises_when_not_converged(spark, examples, monkeypatch):
    monkeypatch.setattr(regression, "MAX_SWEEPS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        regression.fit_regressions(
            spark.createDataFrame(examples), SPEC, "amount", {"": regression.lasso()}
        )


def test_fits_one_weight_per_category_for_large_vocabulary(spark, tmp_path):
    df = spark.range(250_000).selectExpr("md5(string(id)) AS note", "id % 2 AS won")
    save_model(
        spark,
        LogisticLearner(FeatureSpec(one_hot=["note"]), "won").fit(df),
        str(tmp_path),
    )
    model = load_model(spark, str(tmp_path))
    assert isinstance(model.encoder.one_hot[0].values, categories.ValueTable)
    assert (
        len(model.weights)
        == model.transform(df).where("prediction = won").count()
        == 250_000
    )


def test_fold_results_match_for_in_memory_and_table_backed_vocabularies(
    spark, examples, monkeypatch
):
    df = spark.createDataFrame(examples).selectExpr(
        "* EXCEPT (kind)", "if(noise > .1, kind, NULL) AS kind"
    )
    splits = [
        TrainEvalSplit("kind != 'a'", "true"),
        TrainEvalSplit("noise < 0.5", "true"),
    ]
    in_memory_trials = LogisticLearner(SPEC, "won").try_out(
        df, splits, [LogisticSettings()]
    )
    monkeypatch.setattr(categories, "LISTED_VALUES", 0)
    table_backed_trials = LogisticLearner(SPEC, "won").try_out(
        df, splits, [LogisticSettings()]
    )
    for (expected,), (actual,) in zip(
        in_memory_trials, table_backed_trials, strict=True
    ):
        assert expected.scored == actual.scored
        assert expected.model.weights == pytest.approx(actual.model.weights)


def test_logistic_regression_converges_to_optimum(spark, examples, design, vocabulary):
    learner = LogisticLearner(SPEC, "won")
    df = spark.createDataFrame(examples)
    ((trial,),) = learner.try_out(
        df, [TrainEvalSplit("true", "kind = 'a'")], [LogisticSettings(0.1)]
    )
    expected = brute_force.logistic(design, examples.won.to_numpy(), design, 0.1)
    assert list(trial.model.transform(df).toPandas().score) == pytest.approx(
        expected, abs=1e-4
    )
    assert trial.fitted.f1 == pytest.approx(brute_force.f1(examples.won, expected))
    assert trial.scored.n == (examples.kind == "a").sum()


def test_logistic_regression_handles_correlated_high_cardinality_columns(
    spark, examples
):
    rng = np.random.default_rng(9)
    pdf = examples.sample(3000, replace=True, random_state=rng).reset_index(drop=True)
    pdf["won"] ^= rng.random(3000) < 0.2
    pdf["college"] = [f"c{number}" for number in rng.zipf(1.2, 3000) % 700]
    pdf["town"] = pdf.kind + pdf.college.str[-2:]
    train = pdf[:2500]
    spec = FeatureSpec(["x"], ["college", "kind", "town"])
    train_columns = pd.get_dummies(train[spec.one_hot]).columns
    indicators = pd.get_dummies(pdf[spec.one_hot])[train_columns]
    x = np.column_stack([brute_force.z_scores(train, pdf, ["x"]), indicators])
    model = LogisticLearner(spec, "won").fit(spark.createDataFrame(train))
    scores = model.transform(spark.createDataFrame(pdf)).toPandas().score.to_numpy()
    expected = brute_force.logistic(x[:2500], train.won.to_numpy(), x)
    assert scores == pytest.approx(expected, abs=2e-4)


@pytest.mark.parametrize(
    "rule", ["x > 5", "x > 10", "x > -99"], ids=["separable", "rare", "all"]
)
def test_newton_solver_handles_degenerate_labels(spark, examples, rule):
    df = spark.createDataFrame(examples).selectExpr(
        "* EXCEPT (won)", f"int({rule}) AS won"
    )
    scored_df = (
        LogisticLearner(SPEC, "won").fit(df, LogisticSettings(1e4)).transform(df)
    )
    assert scored_df.where("prediction != won").count() <= 1


def test_supports_more_splits_than_fit_in_one_bitmask(spark, examples):
    df = spark.createDataFrame(examples.reset_index())
    splits = [
        TrainEvalSplit(f"index < {200 + i}", f"index >= {399 - i}") for i in range(55)
    ]
    trials = LogisticLearner(SPEC, "won").try_out(df, splits, [LogisticSettings()])
    assert [(t.fitted.n, t.scored.n) for (t,) in trials] == [
        (200 + i, 1 + i) for i in range(55)
    ]


def test_fit_raises_on_empty_input(spark, examples):
    empty_df = spark.createDataFrame(examples).limit(0)
    with pytest.raises(ValueError, match="no rows"):
        LogisticLearner(SPEC, "won").fit(empty_df)
    with pytest.raises(ValueError, match="no rows"):
        regression.fit_regressions(
            empty_df, SPEC, "amount", {"plain": regression.ols()}
        )


def test_gradient_descent_from_moments_matches_row_level_computation(spark, examples):
    x = brute_force.z_scores(examples, examples, ["x"])[:, 0]
    y = examples.amount.to_numpy()
    theta = np.zeros(2)
    for epoch in line_moments(spark.createDataFrame(examples), "x", "amount").descend(
        0.3, 9
    ):
        errors = theta[0] + theta[1] * x - y
        theta -= 0.3 * 2 * np.array([errors.mean(), (errors * x).mean()])
        assert epoch[1:4] == pytest.approx(
            (*theta, np.mean((theta[0] + theta[1] * x - y) ** 2))
        )


def test_simple_regression_requires_non_constant_feature(table):
    df = table(
        "g int, x double, y double",
        [(1, 0.1, 1), (1, 0.1, 2), (2, 1, 0.1), (2, 2, 0.1)],
    )
    assert sorted(fit_lines(df, "x", "y", ["g"]).collect()) == [
        (1, 2, None, None, None),
        (2, 2, 0, 0.1, None),
    ]
    with pytest.raises(ValueError, match="x does not vary"):
        line_moments(df.where("g = 1"), "x", "y")
    with pytest.raises(ValueError, match="Missing required columns: cgpa"):
        line_moments(df, "cgpa", "y")
