"""Dashboard metrics (rates, percentages and means for a binary outcome) and text search.

``outcome`` always names a boolean column, in which null is treated as false.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortkit.functions.expressions import (
    quote_identifiers,
    array,
    literal,
    aliased_columns,
    number,
    quoted,
    string_array,
)


def percent(numerator: str, denominator: str) -> str:
    return f"try_divide(100D * {numerator}, {denominator})"


def aggregate_outcomes(
    df: DataFrame,
    outcome: str,
    amount_columns: Sequence[str] = (),
    mean_columns: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, ``n_<outcome>``, ``<outcome>_pct`` and ``avg_<column>`` per group.

    ``amount_columns`` are averaged over positive rows only, and ``mean_columns`` over all rows.
    """
    positive_count = f"count_if({quoted(outcome)})"
    agg_exprs = {"n": "count(*)", f"n_{outcome}": positive_count}
    agg_exprs[f"{outcome}_pct"] = percent(positive_count, "count(*)")
    for name in amount_columns:
        agg_exprs[f"avg_{name}"] = (
            f"avg({number(name)}) FILTER (WHERE {quoted(outcome)})"
        )
    for name in mean_columns:
        agg_exprs[f"avg_{name}"] = f"avg({number(name)})"
    return df.groupBy(*quote_identifiers(by)).agg(*aliased_columns(**agg_exprs))


def band_shares(df: DataFrame, column: str, edges: Sequence[float]) -> DataFrame:
    """Return ``n`` and ``percent`` of all rows per half-open ``band``, including empty bands."""
    return _compute_shares(
        df, "band", _build_band_conditions(column, edges, closed_end=False)
    )


def category_shares(
    df: DataFrame, column: str, categories: Sequence[str], rest: str
) -> DataFrame:
    """Return ``n`` and ``percent`` per listed ``category``, grouping all others under ``rest``."""
    conditions = {
        value: f"{quoted(column)} <=> {literal(value)}" for value in categories
    }
    conditions[rest] = f"NOT ({' OR '.join(['false', *conditions.values()])})"
    return _compute_shares(df, "category", conditions)


def rate_by_band(
    df: DataFrame, column: str, edges: Sequence[float], outcome: str
) -> DataFrame:
    """Return the outcome rate per ``band``, including empty bands. The last is right-inclusive."""
    counts_expr = array(
        f"struct({literal(band)} AS band, count_if({condition}) AS n, "
        f"count_if({condition} AND {quoted(outcome)}) AS positives)"
        for band, condition in _build_band_conditions(
            column, edges, closed_end=True
        ).items()
    )
    rate_exprs = {
        f"n_{outcome}": "positives",
        f"{outcome}_pct": percent("positives", "n"),
    }
    counts_df = df.agg(*aliased_columns(tallies=counts_expr)).selectExpr(
        "inline(tallies)"
    )
    return counts_df.select("band", "n", *aliased_columns(**rate_exprs))


def search_rows(df: DataFrame, column: str, search_terms: Sequence[str]) -> DataFrame:
    """Return the rows matching each ``search_text`` as a literal, case-insensitive substring."""
    return df.selectExpr(
        f"explode({string_array(search_terms)}) AS search_text", "*"
    ).filter(f"contains(lower(coalesce({quoted(column)}, '')), lower(search_text))")


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Each task shuffles only one row per key."""
    fields = [
        *order_by,
        *(name for name in df.columns if name not in (*key, *order_by)),
    ]
    return (
        df.groupBy(*quote_identifiers(key))
        .agg(
            *aliased_columns(
                _newest=f"max(struct({', '.join(quote_identifiers(fields))}))"
            )
        )
        .selectExpr(
            *(
                quoted(name) if name in key else f"_newest.{quoted(name)}"
                for name in df.columns
            )
        )
    )


def _build_band_conditions(
    column: str, edges: Sequence[float], closed_end: bool
) -> dict[str, str]:
    value, conditions = number(column), {}
    for low, high in itertools.pairwise(edges):
        upper_op = "<=" if closed_end and high == edges[-1] else "<"
        condition = f"{value} >= {literal(low)} AND {value} {upper_op} {literal(high)}"
        conditions[f"{low:g}-{high:g}"] = condition
    return conditions


def _compute_shares(
    df: DataFrame, group_column: str, conditions: Mapping[str, str]
) -> DataFrame:
    """Compute group counts and percentages in one global aggregation, including empty groups."""
    counts_expr = array(
        f"struct({literal(group)} AS {group_column}, count_if({condition}) AS n)"
        for group, condition in conditions.items()
    )
    return (
        df.agg(*aliased_columns(total="count(*)", tallies=counts_expr))
        .selectExpr("total", "inline(tallies)")
        .select(group_column, "n", *aliased_columns(percent=percent("n", "total")))
    )
