"""Pearson correlations over pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from cohortkit.functions.expressions import aliased_columns, number, string_array
from cohortkit.operators.blocks import BLOCK_ROWS, reduce_rows
from cohortkit.operators.columns import (
    column_name,
    add_missing_summary_rows,
    unpivot_numeric,
    require_columns,
)
from cohortkit.runtime import records_to_dataframe

# For a block shifted by one of its own rows, centred / raw sum of squares is at least 1 / BLOCK_ROWS.
_MIN_VARIANCE_RATIO = 0.1 / BLOCK_ROWS


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``r`` for every ordered pair of columns; ``r`` is null if either is constant.

    MLlib has no pairwise deletion of missing values, and one SQL aggregate per pair is too wide to
    compile. Instead, each task computes co-moment matrices for all pairs, which are then merged.
    """
    require_columns(df, columns)
    moments = reduce_rows(
        df, [number(name) for name in columns], _compute_co_moments, _merge_co_moments
    )
    schema = "column_a string, column_b string, n bigint, r double"
    return records_to_dataframe(
        df.sparkSession, _iter_pair_correlations(columns, moments), schema
    )


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Compute each feature's signed ``r`` with the target; ``position`` ranks by descending magnitude."""
    denominator_expr = "sqrt(regr_sxx(_target, value)) * sqrt(regr_syy(_target, value))"
    correlation_expr = f"try_divide(regr_sxy(_target, value), {denominator_expr})"
    correlations_df = (
        unpivot_numeric(
            df.select("*", *aliased_columns(_target=number(target))),
            columns,
            ["_target"],
        )
        .groupBy("column_index")
        .agg(
            *aliased_columns(
                column_name=column_name(columns),
                n="regr_count(_target, value)",
                r=correlation_expr,
            )
        )
        .drop("column_index")
    )
    tiebreak_expr = f"array_position({string_array(columns)}, column_name)"
    ranking_expr = f"struct(coalesce(-abs(r), 1) AS weakness, {tiebreak_expr} AS tie, column_name, n, r)"
    return (
        add_missing_summary_rows(correlations_df, columns)
        .agg(*aliased_columns(ranked=f"sort_array(collect_list({ranking_expr}))"))
        .selectExpr("posexplode(ranked) AS (rank, entry)")
        .selectExpr(
            "entry.column_name AS feature", "entry.n", "entry.r", "rank + 1 AS position"
        )
    )


def _compute_co_moments(block: np.ndarray) -> np.ndarray:
    """Compute four matrices: count, mean of a, centred sum of squares of a, and co-moment of a and b.

    Entry ``[a, b]`` covers the rows where neither column is missing.
    """
    present = ~np.isnan(block)
    offsets = (
        np.nan_to_num(block[present.argmax(axis=0)].diagonal()) if len(block) else 0.0
    )
    x = np.where(present, block - offsets, 0)
    weights = present.astype(float)
    count = weights.T @ weights
    sums = x.T @ weights
    raw_sum_squares = (x * x).T @ weights
    shifted_means = sums / np.maximum(count, 1)
    moments = np.stack(
        [
            count,
            (shifted_means.T + offsets).T,
            raw_sum_squares - sums * shifted_means,
            x.T @ x - sums * shifted_means.T,
        ]
    )
    # Pairs with values far from the column offset suffer catastrophic cancellation. Recomputing with
    # an offset from the pair's own rows restores precision, and a constant column gets exactly 0 variance.
    lost_precision = moments[2] < _MIN_VARIANCE_RATIO * raw_sum_squares
    for pair in np.argwhere(np.triu(lost_precision | lost_precision.T, 1)):
        complete_rows = block[np.ix_(present[:, pair].all(axis=1), pair)]
        moments[:, pair, pair[::-1]] = _compute_co_moments(complete_rows)[
            :, [0, 1], [1, 0]
        ]
    return moments


def _merge_co_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the co-moments of two sets of rows (Chan, Golub and LeVeque 1979)."""
    count = left[0] + right[0]
    right_weight = right[0] / np.maximum(count, 1)
    delta = right[1] - left[1]
    return np.stack(
        [
            count,
            np.where(left[0] > 0, left[1] + delta * right_weight, right[1]),
            left[2] + right[2] + left[0] * right_weight * delta * delta,
            left[3] + right[3] + left[0] * right_weight * (delta * delta.T),
        ]
    )


def _iter_pair_correlations(
    columns: Sequence[str], moments: np.ndarray
) -> Iterator[dict]:
    count, _, sum_squares, cross_products = moments
    cross_products = (cross_products + cross_products.T) / 2
    for a, b in np.ndindex(count.shape):
        r = None
        if sum_squares[a, b] > 0 and sum_squares[b, a] > 0:
            denominator = np.sqrt(sum_squares[a, b]) * np.sqrt(sum_squares[b, a])
            r = 1.0 if a == b else np.clip(cross_products[a, b] / denominator, -1, 1)
        yield {
            "column_a": columns[a],
            "column_b": columns[b],
            "n": int(count[a, b]),
            "r": r,
        }
