"""Evaluation metrics for scored DataFrames, each computed in a single aggregation.

Classification operators read ``label`` (0 or 1) and ``score`` (the probability of 1). Regression
operators read ``actual`` and ``estimate``. All metrics are grouped by the ``by`` columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortkit.functions.expressions import (
    quote_identifiers,
    array,
    clamp,
    literal,
    aliased_columns,
    quoted,
    ratio_or_zero,
)

CUTOFF = 0.5
PREDICTION = f"int(score > {CUTOFF}D)"
SQUARED_ERROR = "(score - label) * (score - label)"

# Confusion matrix cells as (label, prediction) pairs.
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
CONFUSION_COUNTS = {
    name: f"count_if(label = {label} AND {PREDICTION} = {prediction})"
    for name, (label, prediction) in OUTCOMES.items()
}

_EPSILON = 2.0**-52


def binary_label(column: str) -> str:
    """Build a SQL expression that maps 1 or true to 1 and anything else, including null, to 0."""
    return f"int(double({quoted(column)}) <=> 1)"


def residuals(predictions_df: DataFrame) -> DataFrame:
    """Add a ``residual`` column equal to ``actual - estimate``."""
    return predictions_df.selectExpr("*", "actual - estimate AS residual")


def regression_metrics(predictions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mae``, ``mse``, ``rmse`` and ``r2`` (null if ``actual`` is constant)."""
    mse = "avg((actual - estimate) * (actual - estimate))"
    return predictions_df.groupBy(*quote_identifiers(by)).agg(
        *aliased_columns(
            n="count(*)",
            mae="avg(abs(actual - estimate))",
            mse=mse,
            rmse=f"sqrt({mse})",
            r2=f"if(min(actual) < max(actual), 1 - try_divide({mse}, var_pop(actual)), NULL)",
        )
    )


def confusion_matrix(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four rows of ``label``, ``prediction`` and ``n`` per group, including zero counts."""
    cells = array(
        f"struct({label} AS label, {prediction} AS prediction, {name} AS n)"
        for name, (label, prediction) in OUTCOMES.items()
    )
    counts_df = scored_df.groupBy(*quote_identifiers(by)).agg(
        *aliased_columns(**CONFUSION_COUNTS)
    )
    return counts_df.selectExpr(*quote_identifiers(by), f"inline({cells})")


def classification_metrics(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, accuracy, and class 1 precision, recall and F1 (0 if undefined)."""
    counts_df = scored_df.groupBy(*quote_identifiers(by)).agg(
        *aliased_columns(n="count(*)", **CONFUSION_COUNTS)
    )
    return counts_df.select(
        "*",
        *aliased_columns(
            accuracy=ratio_or_zero("tp + tn", "n"),
            precision=ratio_or_zero("tp", "tp + fp"),
            recall=ratio_or_zero("tp", "tp + fn"),
            f1=ratio_or_zero("2 * tp", "2 * tp + fp + fn"),
        ),
    )


def probability_losses(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``brier`` and ``log_loss``, clipping probabilities to keep log loss finite."""
    true_class_prob = clamp("if(label = 1, score, 1 - score)", _EPSILON, 1 - _EPSILON)
    return scored_df.groupBy(*quote_identifiers(by)).agg(
        *aliased_columns(
            n="count(*)",
            brier=f"avg({SQUARED_ERROR})",
            log_loss=f"avg(-ln({true_class_prob}))",
        )
    )


def reliability_curve(
    scored_df: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute ``n``, ``positives``, ``mean_score`` and ``positive_share`` per non-empty ``bin``.

    Bins are closed on the right. Unlike ``floor(score * num_bins)``, counting the edges below a
    score gives the correct bin when it falls exactly on an edge, as random forest scores often do.
    """
    edges_below = [
        f"int(score > {literal(edge / num_bins)})" for edge in range(1, num_bins)
    ]
    return scored_df.groupBy(
        *quote_identifiers(by), *aliased_columns(bin=" + ".join(["0", *edges_below]))
    ).agg(
        *aliased_columns(
            n="count(*)",
            positives="count_if(label = 1)",
            # Clamp the mean so floating-point error in the sum cannot push it outside its bin.
            mean_score="least(greatest(avg(score), min(score)), max(score))",
            positive_share="avg(label)",
        )
    )
