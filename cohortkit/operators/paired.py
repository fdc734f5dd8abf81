"""Paired statistical tests for two classifiers evaluated on the same rows.

Both tests depend only on ``cells``, a contingency table of eight row counts indexed by
``4 * label + 2 * a + b``, where a and b are the two models' predictions. The input is therefore
scanned once, regardless of the number of resamples.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.expressions import (
    quote_identifiers,
    array,
    aliased_columns,
    quoted,
    ratio_or_zero,
)
from cohortkit.functions.hashing import DEFAULT_SEED
from cohortkit.functions.probability import chi_square_tail
from cohortkit.operators.metrics import PREDICTION

# Contingency cell indices of each model's true positives and misclassifications.
_TRUE_POSITIVE_CELLS = {"a": [6, 7], "b": [5, 7]}
_ERROR_CELLS = {"a": [2, 3, 4, 5], "b": [1, 3, 4, 6]}

_MIN_P_VALUE = 1e-300


def count_contingency_cells(
    df: DataFrame, label: str, prediction_a: str, prediction_b: str
) -> DataFrame:
    """Return one row with the contingency ``cells`` for two columns of 0/1 predictions."""
    cell_index = (
        f"4 * {quoted(label)} + 2 * {quoted(prediction_a)} + {quoted(prediction_b)}"
    )
    return _count_cells(df.selectExpr(f"{cell_index} AS cell", "1L AS n"), [])


def count_model_pair_cells(
    scored_df: DataFrame, key: str, model_column: str
) -> DataFrame:
    """Compute ``cells`` per pair ``model_a < model_b``, over keys both scored with the same label.

    To avoid a self-join, each key's rows are aggregated into a set of model predictions, which also
    deduplicates them. Keys with identical sets are counted together, and model pairs are generated
    only from those few distinct sets.
    """
    prediction_struct = (
        f"struct({quoted(model_column)} AS model, label, {PREDICTION} AS prediction)"
    )
    prediction_sets_df = (
        scored_df.groupBy(quoted(key))
        .agg(*aliased_columns(verdicts=f"sort_array(collect_set({prediction_struct}))"))
        .groupBy("verdicts")
        .agg(*aliased_columns(n="count(*)"))
    )
    pairs_df = (
        prediction_sets_df.selectExpr("*", "explode(verdicts) AS a")
        .selectExpr("n", "a", "explode(verdicts) AS b")
        .where("a.model < b.model AND a.label = b.label")
        .selectExpr(
            "a.model AS model_a",
            "b.model AS model_b",
            "4 * a.label + 2 * a.prediction + b.prediction AS cell",
            "n",
        )
    )
    return _count_cells(pairs_df, ["model_a", "model_b"])


def mcnemar(contingency_df: DataFrame) -> DataFrame:
    """Add each model's accuracy and the result of McNemar's test with continuity correction.

    ``only_a`` and ``only_b`` count the rows that only that model classifies correctly. Models that
    never disagree have ``statistic`` 0 and ``p_value`` 1.
    """

    @F.pandas_udf("double")
    def compute_p_value(statistic: pd.Series) -> pd.Series:
        p_values = chi_square_tail(statistic.to_numpy())
        return pd.Series(np.where(p_values < _MIN_P_VALUE, 0.0, p_values))

    error_cells_a = set(_ERROR_CELLS["a"])
    error_cells_b = set(_ERROR_CELLS["b"])
    metric_columns = aliased_columns(
        accuracy_a=f"try_divide(n - {_sum_cells_expr(_ERROR_CELLS['a'])}, n)",
        accuracy_b=f"try_divide(n - {_sum_cells_expr(_ERROR_CELLS['b'])}, n)",
        only_a=_sum_cells_expr(sorted(error_cells_b - error_cells_a)),
        only_b=_sum_cells_expr(sorted(error_cells_a - error_cells_b)),
    )
    statistic = ratio_or_zero("pow(abs(only_a - only_b) - 1, 2)", "only_a + only_b")
    stats_df = contingency_df.select("*", *metric_columns).select(
        "*", *aliased_columns(statistic=statistic)
    )
    return stats_df.withColumn("p_value", compute_p_value("statistic"))


def paired_bootstrap(
    contingency_df: DataFrame,
    num_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add both F1 scores, their difference ``gap``, and its bootstrap mean and percentile interval.

    Sampling n rows with replacement is equivalent to a multinomial draw over the eight cells. The
    F1 difference for each resample is returned in ``gaps``.
    """
    ci_quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @F.pandas_udf("mean_gap double, ci_low double, ci_high double, gaps array<double>")
    def compute_bootstrap_stats(cell_counts: pd.Series) -> pd.DataFrame:
        bootstrap_diffs = (
            _bootstrap_f1_differences(counts, num_resamples, seed)
            for counts in cell_counts
        )
        return pd.DataFrame(
            [
                (diffs.mean(), *np.quantile(diffs, ci_quantiles), diffs)
                for diffs in bootstrap_diffs
            ],
            columns=["mean_gap", "ci_low", "ci_high", "gaps"],
        )

    f1_exprs = {}
    for model in ("a", "b"):
        tp = _sum_cells_expr(_TRUE_POSITIVE_CELLS[model])
        errors = _sum_cells_expr(_ERROR_CELLS[model])
        f1_exprs[f"f1_{model}"] = ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {errors}")
    return contingency_df.select(
        "*",
        *aliased_columns(**f1_exprs),
        compute_bootstrap_stats("cells").alias("_resampled"),
    ).selectExpr("* EXCEPT (_resampled)", "f1_a - f1_b AS gap", "_resampled.*")


def _count_cells(df: DataFrame, by: Sequence[str]) -> DataFrame:
    cells = array(f"coalesce(sum(if(cell = {cell}, n, 0)), 0)" for cell in range(8))
    return df.groupBy(*quote_identifiers(by)).agg(
        *aliased_columns(n="coalesce(sum(n), 0)", cells=cells)
    )


def _sum_cells_expr(indices: Sequence[int]) -> str:
    return f"({' + '.join(f'cells[{index}]' for index in indices)})"


def _bootstrap_f1_differences(
    counts: np.ndarray, num_resamples: int, seed: int
) -> np.ndarray:
    n = int(counts.sum())
    resamples = np.random.default_rng([seed, *counts]).multinomial(
        n, counts / max(n, 1), num_resamples
    )

    def compute_f1(model: str) -> np.ndarray:
        twice_tp = 2 * resamples[:, _TRUE_POSITIVE_CELLS[model]].sum(axis=1)
        return twice_tp / np.maximum(
            twice_tp + resamples[:, _ERROR_CELLS[model]].sum(axis=1), 1
        )

    return compute_f1("a") - compute_f1("b")
