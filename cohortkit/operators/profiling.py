"""Data profiling summaries for exploratory analysis. All of them treat NaN as a missing value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortkit.functions.expressions import (
    quote_identifiers,
    array,
    aliased_columns,
    number,
    quoted,
    rounded_ratio,
    string_array,
)
from cohortkit.operators.columns import (
    classify_columns,
    column_name,
    add_missing_summary_rows,
    nan_to_null,
    unpivot_numeric,
    require_columns,
    unpivot_text,
)
from cohortkit.operators.groups import join_group_summary
from cohortkit.operators.quantiles import QUARTILES, quantiles
from cohortkit.runtime import run_in_parallel, records_to_dataframe, settled

WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9

_FIVE_NUMBER_SUMMARY = {"min": 0.0, **QUARTILES, "max": 1.0}


def overview(rows: DataFrame) -> DataFrame:
    """Return each column's position, data type, kind, total row count and non-null count."""
    numeric_columns = classify_columns(rows).numeric
    kinds = [
        "numeric" if name in numeric_columns else "categorical" for name in rows.columns
    ]
    counts_expr = array(
        f"count({column})" for column in quote_identifiers(rows.columns)
    )
    return (
        nan_to_null(rows)
        .agg(*aliased_columns(n_rows="count(*)", counts=counts_expr))
        .selectExpr("n_rows", "posexplode(counts) AS (column_index, n_values)")
        .selectExpr(
            f"{column_name(rows.columns)} AS column_name",
            "column_index + 1 AS position",
            f"{string_array([dtype for _, dtype in rows.dtypes])}[column_index] AS data_type",
            f"{string_array(kinds)}[column_index] AS kind",
            "n_rows",
            "n_values",
        )
    )


def preview(rows: DataFrame, size: int = 5) -> DataFrame:
    """Return the first ``size`` rows, sorted by all columns left to right for determinism."""
    return rows.orderBy(*quote_identifiers(rows.columns)).limit(size)


def missing_values(rows: DataFrame) -> DataFrame:
    """Rank columns with missing values in ``position``, by ``n_missing`` and then schema order."""
    counts_expr = array(
        f"struct(count({column}) AS n_values, {index} AS column_index)"
        for index, column in enumerate(quote_identifiers(rows.columns))
    )
    return (
        nan_to_null(rows)
        .agg(*aliased_columns(n_rows="count(*)", tallies=f"sort_array({counts_expr})"))
        .selectExpr("n_rows", "posexplode(tallies) AS (rank, tally)")
        .selectExpr(
            f"{column_name(rows.columns, 'tally.column_index')} AS column_name",
            "n_rows - tally.n_values AS n_missing",
            "rank + 1 AS position",
        )
        .filter("n_missing > 0")
    )


def approx_distinct(rows: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return each column's non-null count and approximate distinct count.

    Duplicates do not affect the estimate. By default it is exact up to 16,384 distinct values and
    has a standard error of 0.8% above that.
    """
    hashes_expr = array(
        f"nvl2({column}, xxhash64({column}), NULL)"
        for column in quote_identifiers(rows.columns)
    )
    estimate_expr = f"theta_sketch_estimate(theta_sketch_agg(hashed, {precision_bits}))"
    estimates_df = (
        nan_to_null(rows)
        .selectExpr(f"posexplode({hashes_expr}) AS (column_index, hashed)")
        .groupBy("column_index")
        .agg(*aliased_columns(n_values="count(hashed)", n_distinct=estimate_expr))
        .selectExpr(
            f"{column_name(rows.columns)} AS column_name", "n_values", "n_distinct"
        )
    )
    return add_missing_summary_rows(estimates_df, rows.columns)


def class_distribution(rows: DataFrame, label: str) -> DataFrame:
    """Return the row count and percentage (2 decimals) of each non-null class."""
    grouped = rows.filter(f"{quoted(label)} IS NOT NULL").groupBy(quoted(label))
    return (
        grouped.agg(*aliased_columns(n="count(*)"))
        .agg(
            *aliased_columns(
                total="sum(n)", classes=f"collect_list(struct({quoted(label)}, n))"
            )
        )
        .selectExpr("total", "inline(sort_array(classes))")
        .select(
            quoted(label),
            "n",
            *aliased_columns(percent=rounded_ratio("100 * n", "total", 2)),
        )
    )


def group_means(
    rows: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the row count ``size``, non-null count ``n`` and ``mean`` per group and feature."""
    require_columns(rows, columns)
    means_expr = array(
        f"struct(count({number(name)}) AS n, avg({number(name)}) AS mean)"
        for name in columns
    )
    keys = quote_identifiers(by)
    return (
        rows.groupBy(*keys)
        .agg(*aliased_columns(size="count(*)", means=means_expr))
        .selectExpr(*keys, "size", "posexplode(means) AS (column_index, cell)")
        .selectExpr(
            f"{column_name(columns)} AS feature", *keys, "size", "cell.n", "cell.mean"
        )
    )


def describe(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles per numeric column."""
    columns = classify_columns(rows).numeric if columns is None else columns
    agg_exprs = aliased_columns(
        mean="avg(value)", std="stddev_samp(value)", min="min(value)", max="max(value)"
    )
    moments_df = unpivot_numeric(rows, columns).groupBy("column_index").agg(*agg_exprs)
    summaries = run_in_parallel(
        rows.sparkSession,
        lambda: settled(moments_df),
        lambda: quantiles(rows, columns, QUARTILES),
    )
    return _combine_column_summaries(
        columns, summaries, ["mean", "std", *_FIVE_NUMBER_SUMMARY]
    )


def approx_quartiles(
    rows: DataFrame, columns: Sequence[str], rank_error: float = 0.0009
) -> DataFrame:
    """Return the exact count, min and max, and quartiles accurate to ``rank_error * n`` ranks."""
    summary_df = quantiles(rows, columns, _FIVE_NUMBER_SUMMARY, rank_error=rank_error)
    return _combine_column_summaries(columns, [summary_df], list(_FIVE_NUMBER_SUMMARY))


def _combine_column_summaries(
    columns: Sequence[str], summaries: Sequence[DataFrame], stat_names: Sequence[str]
) -> DataFrame:
    """Merge summaries into one row per column. A column without values gets ``n`` 0 and nulls."""
    records = [{"column_name": name, "n": 0} for name in columns]
    for summary_df in summaries:
        for row in summary_df.take(len(columns)):
            records[row.column_index] |= row.asDict()
    schema = ", ".join(
        ["column_name string", "n bigint", *(f"{name} double" for name in stat_names)]
    )
    return records_to_dataframe(summaries[0].sparkSession, records, schema)


def box_stats(rows: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per ``feature`` and group."""
    keys = ["column_index", *by]
    values_df = unpivot_numeric(rows, columns, by).filter("value IS NOT NULL")
    fence_offset = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1) + {FENCE_TOLERANCE}D"
    return (
        join_group_summary(values_df, quantiles(rows, columns, QUARTILES, by), keys)
        .select(
            "*",
            *aliased_columns(
                inside=f"value >= q1 - ({fence_offset}) AND value <= q3 + ({fence_offset})"
            ),
        )
        .groupBy(*quote_identifiers(keys))
        .agg(
            *aliased_columns(
                n="count(*)",
                **{name: f"first({name})" for name in QUARTILES},
                low_whisker="min(if(inside, least(value, q1), q1))",
                high_whisker="max(if(inside, greatest(value, q3), q3))",
                n_outliers="count_if(NOT inside)",
            )
        )
        .selectExpr(f"{column_name(columns)} AS feature", "* EXCEPT (column_index)")
    )


def category_rates(rows: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Cross-tabulate each column by class: ``n`` and row ``share`` (3 decimals), zeros included."""
    counts_df = (
        unpivot_text(rows, columns, [label])
        .selectExpr("column_index", "value", f"{quoted(label)} AS class")
        .filter("value IS NOT NULL AND class IS NOT NULL")
        .groupBy("column_index", "value", "class")
        .agg(*aliased_columns(n="count(*)"))
    )
    categories_df = counts_df.groupBy("column_index", "value").agg(
        *aliased_columns(
            total="sum(n)", by_class="map_from_entries(collect_list(struct(class, n)))"
        )
    )
    has_values = array(f"count({quoted(name)}) > 0" for name in columns)
    classes_df = (
        rows.groupBy(*aliased_columns(**{"class": quoted(label)}))
        .agg(*aliased_columns(has_values=has_values))
        .selectExpr("class", "posexplode(has_values) AS (column_index, present)")
        .filter("present AND class IS NOT NULL")
    )
    count_expr = "coalesce(try_element_at(by_class, class), 0)"
    return join_group_summary(categories_df, classes_df, ["column_index"]).selectExpr(
        f"{column_name(columns)} AS feature",
        "value AS category",
        f"class AS {quoted(label)}",
        f"{count_expr} AS n",
        f"{rounded_ratio(count_expr, 'total', 3)} AS share",
    )


def histogram(
    rows: DataFrame, column: str, num_bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in equal-width bins ``0..num_bins-1`` over each group's range, zeros included.

    The last bin includes its upper edge. A zero-width range is padded by 0.5 on both sides.
    """
    keys = quote_identifiers(by)
    values_df = rows.selectExpr(*keys, f"{number(column)} AS value").filter(
        "value IS NOT NULL"
    )
    padding = "if(min(value) = max(value), 0.5D, 0D)"
    ranges_df = values_df.groupBy(*keys).agg(
        *aliased_columns(low=f"min(value) - {padding}", high=f"max(value) + {padding}")
    )
    bin_expr = f"int(least(floor(({num_bins} * (value - low)) / (high - low)), {num_bins - 1}))"
    return (
        join_group_summary(values_df, ranges_df, by)
        .groupBy(*keys, "low", "high", *aliased_columns(bin=bin_expr))
        .agg(*aliased_columns(n="count(*)"))
        .groupBy(*keys, "low", "high")
        .agg(*aliased_columns(counts="map_from_entries(collect_list(struct(bin, n)))"))
        .selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS bin")
        .selectExpr(
            *keys,
            "bin",
            f"low + bin * (high - low) / {num_bins} AS bin_low",
            f"low + (bin + 1) * (high - low) / {num_bins} AS bin_high",
            "coalesce(try_element_at(counts, bin), 0) AS n",
        )
    )


def pooled_moments(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count, mean and population stddev pooled across columns, to verify scaling."""
    return (
        unpivot_numeric(rows, columns, by)
        .groupBy(*quote_identifiers(by))
        .agg(
            *aliased_columns(
                n_cells="count(value)", mean="avg(value)", std="stddev_pop(value)"
            )
        )
    )
