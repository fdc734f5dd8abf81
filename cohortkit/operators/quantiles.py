"""Exact quantiles in bounded memory.

Spark's ``percentile`` keeps all distinct values of a group in one buffer. This module instead
counts values in narrow logarithmic buckets, which are partially aggregated before the shuffle. The
counts identify the bucket containing each target rank. If that bucket has one distinct value, as
with rounded measurements, one scan is enough. Otherwise it is subdivided, reaching full double
precision in at most three more scans that read only the unresolved columns. Values must be finite.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortkit.functions.expressions import (
    quote_identifiers,
    array,
    literal,
    aliased_columns,
)
from cohortkit.operators.columns import unpivot_numeric
from cohortkit.operators.groups import join_group_summary, window
from cohortkit.operators.subsets import MEMBERSHIP, count_per_subset, in_subset
from cohortkit.runtime import settled

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_BUCKETS_PER_OCTAVE = 1 << 13
_BUCKETS_PER_REFINEMENT = 1 << 14


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    *,
    subsets: int | None = None,
    rank_error: float = 0.0,
) -> DataFrame:
    """Compute linearly interpolated quantiles of each column per group, ignoring null and NaN.

    Returns ``column_index``, ``by``, ``n`` and one column per entry of ``probabilities``, omitting
    groups without values. With ``subsets``, input rows must have a membership bitmask. All subsets
    share the same scans, and each gets its own row, indexed by ``subset``. A positive
    ``rank_error`` saves scans by allowing an error of up to ``rank_error * n`` ranks; the minimum
    and maximum remain exact.
    """
    id_columns = [*by, MEMBERSHIP] if subsets else by
    group_keys = ["column_index", *by]
    keys = [*group_keys, "subset"] if subsets else group_keys
    needs_refinement = f"low < high AND size > {literal(float(rank_error))} * n"
    values_df = unpivot_numeric(df, columns, id_columns).filter("value IS NOT NULL")
    grouped_df = _group_brackets(
        _build_initial_brackets(values_df, group_keys, keys, probabilities, subsets),
        keys,
        needs_refinement,
    )
    while not grouped_df.filter("unsettled").isEmpty():
        brackets_df = grouped_df.selectExpr(
            *quote_identifiers(keys), "n", "inline(brackets)"
        )
        unresolved_df = brackets_df.filter(needs_refinement)
        column_indices = [
            index
            for (index,) in unresolved_df.select("column_index")
            .distinct()
            .take(len(columns))
        ]
        candidates_df = join_group_summary(
            unpivot_numeric(df, columns, id_columns, only=column_indices),
            unresolved_df,
            group_keys,
        )
        if subsets:
            candidates_df = candidates_df.filter(in_subset("subset"))
        refined_df = brackets_df.filter(f"NOT ({needs_refinement})").unionByName(
            _refine_brackets(candidates_df, keys)
        )
        grouped_df = _group_brackets(refined_df, keys, needs_refinement)
    quantile_exprs = {
        name: _interpolated_quantile_expr(p) for name, p in probabilities.items()
    }
    return grouped_df.select(
        *quote_identifiers(keys), "n", *aliased_columns(**quantile_exprs)
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each column's exact median, ignoring null and NaN, or None if it has no values."""
    median_rows = quantiles(df, columns, MEDIAN).take(len(columns))
    medians_by_index = {row.column_index: row.median for row in median_rows}
    return {name: medians_by_index.get(index) for index, name in enumerate(columns)}


def _build_initial_brackets(
    values_df: DataFrame,
    by: Sequence[str],
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    subsets: int | None,
) -> DataFrame:
    """Find the range ``low..high`` containing each target rank, and the rank's ``offset`` in it."""
    buckets = values_df.groupBy(
        *quote_identifiers(by),
        *aliased_columns(
            _sign="int(signum(value))",
            _magnitude=f"coalesce(floor(log2(abs(value)) * {_BUCKETS_PER_OCTAVE}), 0)",
        ),
    )
    bounds = aliased_columns(low="min(value)", high="max(value)")
    if subsets:
        histogram_df = buckets.agg(
            *bounds, *aliased_columns(sizes=count_per_subset(subsets))
        ).selectExpr(
            *quote_identifiers(by), "low", "high", "posexplode(sizes) AS (subset, size)"
        )
    else:
        histogram_df = buckets.agg(*bounds, *aliased_columns(size="count(*)"))
    positions = [_rank_position_expr(p) for p in probabilities.values()]
    ranks = array(
        f"{round_fn}({position})"
        for position in positions
        for round_fn in ("floor", "ceil")
    )
    totals = aliased_columns(
        n=f"sum(size) {window(keys)}", below=f"sum(size) {window(keys, 'low')} - size"
    )
    return _select_rank_buckets(
        histogram_df.filter("size > 0")
        .select("*", *totals)
        .selectExpr("*", f"explode({ranks}) AS rank")
        .selectExpr("*", "rank AS offset"),
        keys,
    )


def _refine_brackets(candidates_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each bracket into equal-width buckets and keep the one containing the target rank."""
    bucket_expr = f"floor((value - low) / (high - low) * {_BUCKETS_PER_REFINEMENT})"
    return _select_rank_buckets(
        candidates_df.filter("value BETWEEN low AND high")
        .groupBy(
            *quote_identifiers(keys),
            "n",
            "rank",
            "offset",
            *aliased_columns(_part=bucket_expr),
        )
        .agg(*aliased_columns(low="min(value)", high="max(value)", size="count(*)"))
        .select(
            "*",
            *aliased_columns(
                below=f"sum(size) {window([*keys, 'rank'], 'low')} - size"
            ),
        ),
        keys,
    )


def _select_rank_buckets(buckets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return buckets_df.filter("offset >= below AND offset < below + size").selectExpr(
        *quote_identifiers(keys),
        "n",
        "rank",
        "offset - below AS offset",
        "size",
        "low",
        "high",
    )


def _group_brackets(
    brackets_df: DataFrame, keys: Sequence[str], needs_refinement: str
) -> DataFrame:
    """Aggregate brackets into one row per group, with at most two brackets per probability."""
    agg_exprs = aliased_columns(
        brackets="collect_set(struct(rank, offset, size, low, high))",
        unsettled=f"any({needs_refinement})",
    )
    return settled(brackets_df.groupBy(*quote_identifiers(keys), "n").agg(*agg_exprs))


def _rank_position_expr(probability: float) -> str:
    return f"({literal(float(probability))} * (n - 1))"


def _value_at_rank_expr(rank: str) -> str:
    nearest_bound = "b -> if(2 * b.offset < b.size, b.low, b.high)"
    return f"transform(filter(brackets, b -> b.rank = {rank}), {nearest_bound})[0]"


def _interpolated_quantile_expr(probability: float) -> str:
    position = _rank_position_expr(probability)
    lower = _value_at_rank_expr(f"floor({position})")
    upper = _value_at_rank_expr(f"ceil({position})")
    weight = f"({position} - floor({position}))"
    return (
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )
