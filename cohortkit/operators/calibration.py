"""Per-group probability calibration with Platt scaling and isotonic regression.

All operators read ``label`` (0 or 1) and ``score`` (within 0..1).
"""

import functools
import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortkit.functions.expressions import (
    quote_identifiers,
    clamp,
    literal,
    aliased_columns,
    quoted,
)
from cohortkit.functions.probability import sigmoid
from cohortkit.operators.groups import apply_to_summaries, join_group_summary, window
from cohortkit.operators.metrics import probability_losses
from cohortkit.runtime import settled

# Scores are binned by margin (slope * score + intercept). The initial slope exceeds most fitted ones.
_INITIAL_COEFFICIENTS = {"slope": "16D", "intercept": "-8D"}
_BINS_PER_MARGIN = 256
_SATURATED_MARGIN = 40
# A fit is final if no bin in the sigmoid's unsaturated region is wider than this, in margin units.
_MAX_BIN_WIDTH = 1 / 32
_CURVED_MARGIN = 30
_MAX_BINNINGS = 12
_MAX_NEWTON_STEPS = 200
_SEGMENT_CELLS = 256

_SIGMOID_SCHEMA = """
    positives bigint, negatives bigint, slope double, intercept double, brier_calibrated double,
    resolved boolean
"""
_BLOCK_COLUMNS = ("score_low", "score_high", "n", "positives")
_BLOCK_SCHEMA = (
    "block int, score_low double, score_high double, n bigint, positives bigint"
)


def fit_sigmoids(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit Platt scaling (Platt 1999) for each group.

    Returns ``slope``, ``intercept`` and ``brier_calibrated``, which are null for a group with one
    class or one distinct score.

    The coefficients are fitted to the count, mean and standard deviation of narrow score bins, within
    which the sigmoid is approximately quadratic. One scan is usually enough. If the fitted sigmoid is
    too steep for its bins, that group is rebinned using the new coefficients.
    """
    scored_df = scored_df.select(*quote_identifiers(by), "label", "score")
    pending_df = scored_df.select("*", *aliased_columns(**_INITIAL_COEFFICIENTS))
    resolved_dfs = []
    for _ in range(_MAX_BINNINGS):
        fit_df = settled(
            apply_to_summaries(
                _aggregate_margin_bins(pending_df, by),
                by,
                _fit_platt_coefficients,
                _SIGMOID_SCHEMA,
            )
        )
        resolved_dfs.append(fit_df.filter("resolved"))
        unresolved_df = fit_df.filter("NOT resolved")
        if unresolved_df.isEmpty():
            return functools.reduce(DataFrame.unionByName, resolved_dfs).drop(
                "resolved"
            )
        pending_df = join_group_summary(
            scored_df,
            unresolved_df.select(*quote_identifiers(by), "slope", "intercept"),
            by,
        )
    raise RuntimeError(
        f"A sigmoid was still too steep for its bins after {_MAX_BINNINGS} scans"
    )


def apply_sigmoids(
    scored_df: DataFrame,
    sigmoids_df: DataFrame,
    by: Sequence[str] = (),
    output_column: str = "platt",
) -> DataFrame:
    """Add the Platt-calibrated probability, keeping only the groups present in ``sigmoids_df``."""
    coefficients_df = sigmoids_df.selectExpr(
        *quote_identifiers(by), "slope AS _slope", "intercept AS _intercept"
    )
    return join_group_summary(scored_df, coefficients_df, by).selectExpr(
        *quote_identifiers(scored_df.columns),
        f"1 / (1 + exp(-(_slope * score + _intercept))) AS {quoted(output_column)}",
    )


def fit_isotonic(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit isotonic regression per group, returning numbered score blocks with one value each.

    Adjacent violators can be pooled in any order, so each task pools its own score range and only the
    remaining blocks are shuffled by group. Few remain: n rows yield at most about n^(2/3) blocks with
    strictly increasing positive rates, and usually about n^(1/3).
    """
    group_keys = quote_identifiers(by)
    counts_df = (
        scored_df.groupBy(*group_keys, *aliased_columns(score_low="score"))
        .agg(*aliased_columns(n="count(*)", positives="count_if(label = 1)"))
        .repartitionByRange(*group_keys, "score_low")
        .sortWithinPartitions(*group_keys, "score_low")
        .selectExpr(
            *group_keys, "score_low", "score_low AS score_high", "n", "positives"
        )
    )
    pooled_df = counts_df.mapInArrow(
        functools.partial(_pool_partition, by=list(by)), counts_df.schema
    )
    blocks_df = apply_to_summaries(pooled_df, by, _build_numbered_blocks, _BLOCK_SCHEMA)
    return blocks_df.selectExpr("*", "positives / n AS calibrated")


def apply_isotonic(
    scored_df: DataFrame,
    blocks_df: DataFrame,
    by: Sequence[str] = (),
    output_column: str = "isotonic",
) -> DataFrame:
    """Add the isotonic-calibrated probability.

    Values are linearly interpolated between blocks, and constant within a block and outside the
    fitted range. Each segment is exploded into the grid cells it overlaps, which turns the range join
    into an equi-join where a row matches only the few segments in its cell.
    """
    block_window = window(by, "block")
    segments_df = (
        blocks_df.selectExpr(
            *quote_identifiers(by),
            "if(block = 1, 0D, score_low) AS start",
            "score_high",
            "calibrated",
            f"lead(score_low, 1, 2D) {block_window} AS next_start",
            f"coalesce(lead(calibrated) {block_window} - calibrated, 0) AS rise",
        )
        .selectExpr(
            *quote_identifiers(by),
            "calibrated AS _level",
            "stack(2, start, score_high, 0D, score_high, next_start, rise) AS (_from, _to, _rise)",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_cell('_from')}, {_cell('least(_to, 1)')})) AS _cell",
        )
    )
    return (
        join_group_summary(
            scored_df.select("*", *aliased_columns(_cell=_cell("score"))),
            segments_df,
            [*by, "_cell"],
        )
        .filter("score >= _from AND score < _to")
        .selectExpr(
            *quote_identifiers(scored_df.columns),
            f"_level + _rise * ((score - _from) / (_to - _from)) AS {quoted(output_column)}",
        )
    )


def cross_calibrate(folds_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add out-of-fold ``platt`` and ``isotonic`` probabilities, using ``half`` (1 or 2) as the fold.

    Groups in which either fold has one class or one distinct score are dropped. ``folds_df`` is read
    three times, so it should be materialised.
    """
    fold_keys = [*by, "half"]
    swap_fold_exprs = ["* EXCEPT (half)", "3 - half AS half"]
    sigmoids_df = (
        fit_sigmoids(folds_df, fold_keys)
        .select("*", *aliased_columns(fitted_halves=f"count(slope) {window(by)}"))
        .filter("fitted_halves = 2")
    )
    blocks_df = fit_isotonic(folds_df, fold_keys)
    platt_df = apply_sigmoids(
        folds_df, sigmoids_df.selectExpr(*swap_fold_exprs), fold_keys
    )
    return apply_isotonic(platt_df, blocks_df.selectExpr(*swap_fold_exprs), fold_keys)


def stack_variants(
    calibrated_df: DataFrame, variants: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per ``variant``: 'raw' for ``score``, then each calibrated column."""
    pairs = ", ".join(f"{literal(name)}, {quoted(name)}" for name in variants)
    stack_expr = (
        f"stack({len(variants) + 1}, 'raw', score, {pairs}) AS (variant, score)"
    )
    return calibrated_df.selectExpr(*quote_identifiers(by), "label", stack_expr)


def compare_variants(stacked_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each variant's losses and its percentage reduction in Brier score relative to 'raw'."""
    aggregations = aliased_columns(
        raw="max(if(variant = 'raw', brier, NULL))",
        variants="collect_list(struct(variant, n, brier, log_loss))",
    )
    return (
        probability_losses(stacked_df, [*by, "variant"])
        .groupBy(*quote_identifiers(by))
        .agg(*aggregations)
        .selectExpr(*quote_identifiers(by), "raw", "inline(variants)")
        .selectExpr(
            "* EXCEPT (raw)",
            "try_divide(100 * (raw - brier), raw) AS reduction_percent",
        )
    )


def _cell(score_expr: str) -> str:
    return f"floor({score_expr} * {_SEGMENT_CELLS})"


def _aggregate_margin_bins(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    margin_expr = clamp(
        "slope * score + intercept", -_SATURATED_MARGIN, _SATURATED_MARGIN
    )
    margin_bin = aliased_columns(bin=f"floor({margin_expr} * {_BINS_PER_MARGIN})")
    return (
        scored_df.groupBy(*quote_identifiers(by), "label", *margin_bin)
        .agg(
            *aliased_columns(
                n="count(*)",
                mean="avg(score)",
                deviation="stddev_pop(score)",
                low="min(score)",
                high="max(score)",
            )
        )
        .drop("bin")
    )


def _fit_platt_coefficients(
    label: np.ndarray,
    n: np.ndarray,
    mean: np.ndarray,
    deviation: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> dict[str, list]:
    positives = int(n[label == 1].sum())
    negatives = int(n[label == 0].sum())
    slope = intercept = brier = None
    resolved = True
    if positives and negatives and low.min() < high.max():
        # Approximate each bin with two points, one standard deviation either side of its mean.
        scores = np.concatenate([mean - deviation, mean + deviation])
        labels = np.tile(label, 2)
        weights = np.tile(n, 2) / (2 * n.sum())
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        centre = weights @ scores
        scale = high.max() - low.min()
        scaled_slope, scaled_intercept = _minimise_cross_entropy(
            (scores - centre) / scale, targets, weights
        )
        slope = scaled_slope / scale
        intercept = scaled_intercept - scaled_slope * centre / scale
        brier = weights @ (sigmoid(slope * scores + intercept) - labels) ** 2
        margin_bounds = np.clip(
            slope * np.stack([low, high]) + intercept, -_CURVED_MARGIN, _CURVED_MARGIN
        )
        resolved = bool(np.ptp(margin_bounds, axis=0).max() <= _MAX_BIN_WIDTH)
    return {
        "positives": [positives],
        "negatives": [negatives],
        "slope": [slope],
        "intercept": [intercept],
        "brier_calibrated": [brier],
        "resolved": [resolved],
    }


def _minimise_cross_entropy(
    x: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept by Newton's method, halving any step that increases the loss."""
    design = np.column_stack([x, np.ones_like(x)])

    def compute_loss(coefficients: np.ndarray) -> float:
        margins = design @ coefficients
        return weights @ (np.logaddexp(0, margins) - targets * margins)

    coefficients = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        fitted = sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (fitted - targets))
        hessian = (design.T * (weights * fitted * (1 - fitted))) @ design
        step = np.linalg.lstsq(hessian, gradient, rcond=0)[0]
        if step @ gradient < 1e-14:
            return coefficients - step
        while compute_loss(coefficients - step) > compute_loss(coefficients):
            step /= 2
        if np.array_equal(coefficients - step, coefficients):
            return coefficients
        coefficients = coefficients - step
    raise RuntimeError(f"The sigmoid did not converge in {_MAX_NEWTON_STEPS} steps")


def _pool_adjacent_violators(
    score_low: np.ndarray, score_high: np.ndarray, n: np.ndarray, positives: np.ndarray
) -> dict[str, np.ndarray]:
    """Pool adjacent blocks until their positive rates are strictly increasing."""
    # Cross-multiply to compare rates exactly, using Python integers where int64 could overflow.
    exact_dtype = np.int64 if n.sum() < 2**31 else object
    while True:
        is_increasing = (
            positives[:-1].astype(exact_dtype) * n[1:]
            < positives[1:].astype(exact_dtype) * n[:-1]
        )
        if is_increasing.all():
            return dict(
                zip(_BLOCK_COLUMNS, (score_low, score_high, n, positives), strict=True)
            )
        starts = np.flatnonzero(np.r_[True, is_increasing])
        score_low = score_low[starts]
        score_high = np.maximum.reduceat(score_high, starts)
        n = np.add.reduceat(n, starts)
        positives = np.add.reduceat(positives, starts)


def _pool_partition(
    batches: Iterator[pa.RecordBatch], by: list[str]
) -> Iterator[pa.RecordBatch]:
    """Pool each sorted batch as it is read, then pool the few remaining blocks across batches."""
    pooled_tables = [
        blocks for batch in batches for blocks in _pool_groups(pa.table(batch), by)
    ]
    if pooled_tables:
        for blocks in _pool_groups(pa.concat_tables(pooled_tables), by):
            yield from blocks.to_batches()


def _pool_groups(table: pa.Table, by: list[str]) -> Iterator[pa.Table]:
    indexed_table = table.append_column("_row", [np.arange(table.num_rows)])
    group_offsets = indexed_table.group_by(by, use_threads=False).aggregate(
        [("_row", "min")]
    )
    starts = sorted(group_offsets["_row_min"].to_pylist())
    for start, end in itertools.pairwise([*starts, table.num_rows]):
        blocks = _pool_adjacent_violators(
            *(table[name][start:end].to_numpy() for name in _BLOCK_COLUMNS)
        )
        group_keys = {name: table[name].slice(start, len(blocks["n"])) for name in by}
        yield pa.table({**group_keys, **blocks})


def _build_numbered_blocks(**columns: np.ndarray) -> dict[str, np.ndarray]:
    order = np.argsort(columns["score_low"])
    blocks = _pool_adjacent_violators(
        *(columns[name][order] for name in _BLOCK_COLUMNS)
    )
    return {"block": np.arange(1, len(blocks["n"]) + 1), **blocks}
