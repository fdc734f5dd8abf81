"""Probability calibration for classifiers using held-out folds."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortkit.functions.expressions import quote_identifiers, aliased_columns
from cohortkit.models.trials import Model
from cohortkit.operators.calibration import (
    apply_isotonic,
    apply_sigmoids,
    fit_isotonic,
    fit_sigmoids,
)
from cohortkit.operators.metrics import binary_label
from cohortkit.runtime import cached, run_in_parallel, settled

# The largest double below 1, since a sigmoid's output is strictly less than 1.
_MAX_PROBABILITY = 1 - 2.0**-53


@dataclass(frozen=True)
class CalibratedModel:
    """An ensemble of one model per fold, each with calibrators fitted on its held-out scores."""

    models: Sequence[Model]
    sigmoids: DataFrame
    blocks: DataFrame | None

    def calibrated_scores(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return calibrated probabilities averaged across folds: ``platt`` and, if fitted, ``isotonic``.

        ``key_columns`` are kept in the output and must uniquely identify a row.
        """
        stack_args = []
        for fold, model in enumerate(self.models, start=1):
            df = (
                model.transform(df)
                .drop("prediction")
                .withColumnRenamed("score", f"_s{fold}")
            )
            stack_args.append(f"{fold}, _s{fold}")
        stack_expr = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (fold, score)"
        )
        fold_scores_df = df.selectExpr(*quote_identifiers(key_columns), stack_expr)
        calibrated_df = apply_sigmoids(fold_scores_df, self.sigmoids, ["fold"])
        agg_exprs = {"platt": f"least(avg(platt), {_MAX_PROBABILITY}D)"}
        if self.blocks is not None:
            calibrated_df = apply_isotonic(calibrated_df, self.blocks, ["fold"])
            agg_exprs["isotonic"] = "avg(isotonic)"
        return calibrated_df.groupBy(*quote_identifiers(key_columns)).agg(
            *aliased_columns(**agg_exprs)
        )


def calibrate(
    models: Sequence[Model], df: DataFrame, label: str, isotonic: bool = True
) -> CalibratedModel:
    """Calibrate model i on ``fold`` i (1-based), which must have been held out from its training data.

    A degenerate fold (a single class or a constant score) falls back to a constant sigmoid equal
    to its smoothed positive rate.
    """
    fold_dfs = (
        model.transform(df.filter(f"fold = {i}"))
        for i, model in enumerate(models, start=1)
    )
    held_out_df = functools.reduce(DataFrame.unionByName, fold_dfs)
    with cached(
        held_out_df.selectExpr("fold", f"{binary_label(label)} AS label", "score")
    ) as scored_df:
        sigmoids_df, isotonic_df = run_in_parallel(
            df.sparkSession,
            lambda: fit_sigmoids(scored_df, ["fold"]),
            lambda: settled(fit_isotonic(scored_df, ["fold"])) if isotonic else None,
        )
    sigmoids_df = sigmoids_df.selectExpr(
        "fold",
        "coalesce(slope, 0) AS slope",
        "coalesce(intercept, ln((positives + 1) / (negatives + 1))) AS intercept",
    )
    return CalibratedModel(models, sigmoids_df, isotonic_df)
