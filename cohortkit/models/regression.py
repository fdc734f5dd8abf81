"""Ordinary least squares, ridge, lasso and elastic net regression.

Squared error depends on the data only through its Gram matrix, which is computed in one scan and
reused for every penalty. When there are too many one-hot features for that matrix, the same optimum
is found iteratively over the data: by conjugate gradients, or by MLlib if there is an L1 penalty.
"""

import functools
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from cohortkit.functions.expressions import (
    quote_identifiers,
    literal,
    aliased_columns,
    number,
    quoted,
)
from cohortkit.models.features import FeatureEncoder, FeatureSpec
from cohortkit.models.linear import DesignLayout, LinearModel, shared_inputs
from cohortkit.operators.blocks import RowBlocks, cached_blocks, reduce_rows
from cohortkit.operators.cleaning import drop_incomplete_rows
from cohortkit.operators.metrics import regression_metrics
from cohortkit.runtime import cached, run_in_parallel, collect_single_row

MAX_SWEEPS = 100_000
MAX_PASSES = 10_000

# Relative tolerance: conjugate gradients stop when the residual norm falls to this fraction of its initial value.
_RESIDUAL_SHARE = 1e-10


@dataclass(frozen=True)
class Penalty:
    """Regularisation strengths. For m rows with sum of squared errors S, the model minimises

    ``S / 2m + l1 * sum|w| + (l2 + ridge / m) * sum(w^2) / 2``. The intercept is not penalised.
    """

    l1: float = 0.0
    l2: float = 0.0
    ridge: float = 0.0

    def l2_for(self, rows: float) -> float:
        return self.l2 + self.ridge / rows


def ols() -> Penalty:
    """Return a zero penalty. If the solution is not unique, the minimum-norm one is used."""
    return Penalty()


def ridge(alpha: float = 1.0) -> Penalty:
    return Penalty(ridge=alpha)


def lasso(alpha: float = 0.01) -> Penalty:
    return Penalty(l1=alpha)


def elastic_net(alpha: float = 0.01, l1_ratio: float = 0.5) -> Penalty:
    return Penalty(l1=alpha * l1_ratio, l2=alpha * (1 - l1_ratio))


def fit_regressions(
    rows: DataFrame,
    features: FeatureSpec,
    target: str,
    penalties: Mapping[str, Penalty],
) -> dict[str, LinearModel]:
    """Fit one model per named penalty on the same features, dropping rows with a missing target."""
    features.check(rows, target)
    labelled_df = drop_incomplete_rows(rows, [target]).selectExpr(
        *quote_identifiers([*features.columns, target])
    )
    with cached(labelled_df) as train_df:
        encoder = features.fit(train_df)
        source_df, inputs, (design,) = shared_inputs(train_df, [encoder])
        if design.wide:
            smooth_penalties = {
                name: penalty for name, penalty in penalties.items() if not penalty.l1
            }
            l1_penalties = {
                name: penalty for name, penalty in penalties.items() if penalty.l1
            }
            models = (
                _fit_with_mllib(train_df, encoder, target, l1_penalties)
                if l1_penalties
                else {}
            )
            with cached_blocks(source_df, [*inputs, quoted(target)]) as blocks:
                for name, coefficients in _conjugate_gradients(
                    blocks, design, smooth_penalties
                ).items():
                    models[name] = design.model(encoder, coefficients, logistic=False)
            return {name: models[name] for name in penalties}
        gram = reduce_rows(
            source_df, [*inputs, quoted(target)], functools.partial(_gram, design)
        )
    if gram[-1, -1] == 0:
        raise ValueError(f"There are no rows to learn {target} from")
    return {
        name: design.model(encoder, _solve(gram, penalty), logistic=False)
        for name, penalty in penalties.items()
    }


def compare_regressors(
    rows: DataFrame, target: str, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Compute regression metrics for each named ``model`` in a single scan."""
    rows = drop_incomplete_rows(rows, [target])
    for index, model in enumerate(models.values()):
        rows = model.transform(rows).withColumnRenamed("estimate", f"_estimate_{index}")
    stack_args = ", ".join(
        f"{literal(name)}, _estimate_{index}" for index, name in enumerate(models)
    )
    unpivoted_df = rows.selectExpr(
        f"{number(target)} AS actual",
        f"stack({len(models)}, {stack_args}) AS (model, estimate)",
    )
    return regression_metrics(unpivoted_df, ["model"])


def _gram(design: DesignLayout, block: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of the target, features and intercept column, in that order."""
    columns = np.column_stack([block[:, -1], design.matrix(block)])
    return columns.T @ columns


def _solve(gram: np.ndarray, penalty: Penalty) -> np.ndarray:
    """Return the fitted weights, followed by the intercept."""
    n = gram[-1, -1]
    means = gram[-1, :-1] / n
    covariance = gram[:-1, :-1] / n - np.outer(means, means)
    hessian = covariance[1:, 1:] + penalty.l2_for(n) * np.eye(len(means) - 1)
    if penalty.l1:
        weights = _coordinate_descent(hessian, covariance[0, 1:], penalty.l1)
    else:
        weights = _min_norm_solution(hessian, covariance[0, 1:])
    return np.append(weights, means[0] - weights @ means[1:])


def _min_norm_solution(hessian: np.ndarray, target_cov: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of the normal equations, which full one-hot encoding makes singular.

    Rank is determined after scaling to a unit diagonal, so rare categories are not treated as collinear.
    """
    scale = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1))
    eigenvalues, eigenvectors = np.linalg.eigh(hessian / np.outer(scale, scale))
    eigenvectors /= scale[:, None]
    nonzero = eigenvalues > 1e-10
    weights = eigenvectors[:, nonzero] @ (
        target_cov @ eigenvectors[:, nonzero] / eigenvalues[nonzero]
    )
    null_space = np.linalg.qr(eigenvectors[:, ~nonzero])[0]
    return weights - null_space @ (weights @ null_space)


def _coordinate_descent(
    hessian: np.ndarray, target_cov: np.ndarray, l1: float
) -> np.ndarray:
    """Soft-threshold one weight at a time (Friedman, Hastie and Tibshirani 2010)."""
    weights = np.zeros(len(target_cov))
    diagonal = np.diag(hessian)
    for _ in range(MAX_SWEEPS):
        prev_weights = weights.copy()
        for j in np.flatnonzero(diagonal > 0):
            residual_cov = (
                target_cov[j] - hessian[j] @ weights + diagonal[j] * weights[j]
            )
            weights[j] = (
                max(residual_cov - l1, 0) + min(residual_cov + l1, 0)
            ) / diagonal[j]
        if np.allclose(weights, prev_weights, rtol=1e-10, atol=1e-12):
            return weights
    raise RuntimeError(f"Coordinate descent did not converge in {MAX_SWEEPS} sweeps")


def _conjugate_gradients(
    blocks: RowBlocks, design: DesignLayout, penalties: Mapping[str, Penalty]
) -> dict[str, np.ndarray]:
    """Solve the normal equations for centred features, sharing each pass across all penalties.

    Starting from zero without preconditioning keeps the iterates in the row space, which gives the
    minimum-norm solution when the solution is not unique.
    """
    intercept_idx = design.dense - 1
    sums, xty = blocks.total(functools.partial(_column_sums, design))
    n = sums[intercept_idx]
    means = sums / sums[intercept_idx]
    l2 = np.array([penalty.l2_for(n) for penalty in penalties.values()])[:, None]
    residuals = np.tile((xty - means * xty[intercept_idx]) / n, (len(penalties), 1))
    weights = np.zeros_like(residuals)
    directions = residuals.copy()
    sq_norms = np.vecdot(residuals, residuals)
    tolerance = _RESIDUAL_SHARE**2 * (sq_norms + (xty[intercept_idx] / n) ** 2)
    for _ in range(MAX_PASSES):
        if not (active := sq_norms > tolerance).any():
            weights[:, intercept_idx] = xty[intercept_idx] / n - weights @ means
            return dict(zip(penalties, weights, strict=True))
        active_dirs = directions[active]
        centred = active_dirs.copy()
        centred[:, intercept_idx] = -active_dirs @ means
        products = blocks.total(functools.partial(_normal_products, design, centred))
        hessian_products = (products - products[:, [intercept_idx]] * means) / n + l2[
            active
        ] * active_dirs
        step_sizes = (sq_norms[active] / np.vecdot(active_dirs, hessian_products))[
            :, None
        ]
        weights[active] += step_sizes * active_dirs
        residuals[active] -= step_sizes * hessian_products
        prev_sq_norms = sq_norms[active]
        sq_norms = np.vecdot(residuals, residuals)
        directions[active] = (
            residuals[active]
            + (sq_norms[active] / prev_sq_norms)[:, None] * active_dirs
        )
    raise RuntimeError(f"Least squares did not converge in {MAX_PASSES} passes")


def _column_sums(design: DesignLayout, block: np.ndarray) -> np.ndarray:
    """Return each feature's sum and its dot product with the target."""
    x = design.matrix(block)
    entries = design.wide_entries(block)
    return np.array(
        [
            _weighted_sums(design, x, entries, weights)
            for weights in (x[:, -1], block[:, -1])
        ]
    )


def _normal_products(
    design: DesignLayout, coefficients: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ w`` for each coefficient vector ``w``."""
    x, (row_ids, col_ids) = design.matrix(block), design.wide_entries(block)
    predictions = (
        x @ w[: design.dense] + np.bincount(row_ids, w[col_ids], len(x))
        for w in coefficients
    )
    return np.array(
        [
            _weighted_sums(design, x, (row_ids, col_ids), y_pred)
            for y_pred in predictions
        ]
    )


def _weighted_sums(
    design: DesignLayout,
    x: np.ndarray,
    entries: tuple[np.ndarray, np.ndarray],
    by: np.ndarray,
) -> np.ndarray:
    row_ids, col_ids = entries
    return np.append(
        by @ x, np.bincount(col_ids, by[row_ids], design.width)[design.dense :]
    )


def _fit_with_mllib(
    rows: DataFrame,
    encoder: FeatureEncoder,
    target: str,
    penalties: Mapping[str, Penalty],
) -> dict[str, LinearModel]:
    train_df = encoder.with_vector(rows, "_features").selectExpr(
        "_features AS features", f"{number(target)} AS label"
    )
    label_stats = collect_single_row(
        train_df.agg(*aliased_columns(n="count(*)", deviation="stddev_pop(label)"))
    )

    def fit_model(penalty: Penalty) -> LinearModel:
        # MLlib scales the label to unit variance, which divides its L2 term by the label's standard deviation.
        reg_param = (
            penalty.l1 + penalty.l2_for(label_stats["n"]) * label_stats["deviation"]
        )
        mllib_model = LinearRegression(
            regParam=reg_param,
            elasticNetParam=penalty.l1 / reg_param,
            standardization=False,
            maxIter=MAX_PASSES,
            tol=1e-12,
        ).fit(train_df)
        if mllib_model.summary.totalIterations >= MAX_PASSES:
            raise RuntimeError(
                f"The penalised fit did not converge in {MAX_PASSES} passes"
            )
        return LinearModel(
            encoder, mllib_model.coefficients.toArray().tolist(), mllib_model.intercept
        )

    fit_tasks = (
        functools.partial(fit_model, penalty) for penalty in penalties.values()
    )
    return dict(
        zip(penalties, run_in_parallel(rows.sparkSession, *fit_tasks), strict=True)
    )
