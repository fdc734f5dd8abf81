"""Per-group operations that stay parallel under data skew."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortkit.functions.expressions import (
    quote_identifiers,
    array,
    literal,
    aliased_columns,
    quoted,
)
from cohortkit.runtime import collect_bounded, records_to_dataframe, settled

JOIN_SALTS = 64


def window(by: Sequence[str], order_by: str | None = None) -> str:
    """Build a SQL window clause. Use it only where partition sizes are known to be bounded."""
    partition_clause = f"PARTITION BY {', '.join(quote_identifiers(by))}" if by else ""
    return (
        f"OVER ({partition_clause} ORDER BY {order_by})"
        if order_by
        else f"OVER ({partition_clause})"
    )


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Inner-join rows to their group's summary, using null-safe equality on the join keys.

    The summary is materialised first and broadcast if it is small. Otherwise the join is salted, so
    that the rows of a hot key are spread across tasks.
    """
    summary_df = settled(summary_df)
    if not by:
        return _inline_summary(df, summary_df)
    aliases = {name: f"_key_{index}" for index, name in enumerate(by)}
    join_condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in aliases.items()
    )
    aliased_df = summary_df.withColumnsRenamed(aliases)
    if summary_df.isLocal():
        return df.join(F.broadcast(aliased_df), F.expr(join_condition)).drop(
            *aliases.values()
        )
    salted_df = df.selectExpr("*", f"spark_partition_id() % {JOIN_SALTS} AS _salt")
    replicated_df = aliased_df.selectExpr(
        "*", f"explode(sequence(0, {JOIN_SALTS - 1})) AS _copy"
    )
    joined_df = salted_df.join(
        replicated_df, F.expr(f"{join_condition} AND _salt = _copy")
    )
    return joined_df.drop(*aliases.values(), "_salt", "_copy")


def _inline_summary(df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Inline a small global summary into the query plan as literals to avoid a join."""
    structs_expr = array(
        f"struct({', '.join(map(literal, row))})" for row in summary_df.collect()
    )
    row_type = summary_df.schema.simpleString()
    return df.selectExpr("*", f"inline(CAST({structs_expr} AS array<{row_type}>))")


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    bucket_column: str,
    order_by: str,
    count_columns: Sequence[str],
    previous: bool = False,
) -> DataFrame:
    """Compute running totals along ``order_by`` per group, without sorting a group in one task.

    ``bucket_column`` must split each group into ordered, contiguous ranges, and ``order_by`` must be
    unique within a bucket. For each count column ``x``, this adds ``x_before`` (the sum over all
    earlier rows), ``x_total`` (the group's sum) and, if ``previous`` is set, ``x_previous`` (the
    preceding row's value).

    Only bucket totals are summed per group. Each bucket then gets a leading sentinel row holding the
    offsets from earlier buckets, so it can be processed independently.
    """
    bucket_window = window([*by, bucket_column], f"_opens DESC, {quoted(order_by)}")
    bucket_aggregations, output_exprs = {}, {}
    for name in count_columns:
        bucket_aggregations[f"_sum_{name}"] = f"sum({name})"
        bucket_aggregations[f"_last_{name}"] = (
            f"max_by({name}, {quoted(order_by)})" if previous else "0L"
        )
        output_exprs[f"{name}_before"] = (
            f"sum(coalesce({name}, _before_{name})) {bucket_window} - {name}"
        )
        output_exprs[f"{name}_total"] = f"max(_total_{name}) {bucket_window}"
        if previous:
            output_exprs[f"{name}_previous"] = (
                f"lag(coalesce({name}, _previous_{name})) {bucket_window}"
            )
    totals_df = df.groupBy(*quote_identifiers([*by, bucket_column])).agg(
        *aliased_columns(**bucket_aggregations)
    )
    if by:
        offsets_df = _group_bucket_offsets(totals_df, by, bucket_column, count_columns)
    else:
        offsets_df = _global_bucket_offsets(totals_df, bucket_column, count_columns)
    return (
        df.selectExpr("*", "false AS _opens")
        .unionByName(
            offsets_df.selectExpr("*", "true AS _opens"), allowMissingColumns=True
        )
        .select("*", *aliased_columns(**output_exprs))
        .where("NOT _opens")
        .selectExpr(*quote_identifiers([*df.columns, *output_exprs]))
    )


def _group_bucket_offsets(
    totals_df: DataFrame,
    by: Sequence[str],
    bucket_column: str,
    count_columns: Sequence[str],
) -> DataFrame:
    group_window = window(by, quoted(bucket_column))
    offset_exprs = {}
    for name in count_columns:
        offset_exprs |= {
            f"_before_{name}": f"sum(_sum_{name}) {group_window} - _sum_{name}",
            f"_total_{name}": f"sum(_sum_{name}) {window(by)}",
            f"_previous_{name}": f"lag(_last_{name}) {group_window}",
        }
    return totals_df.select(
        *quote_identifiers([*by, bucket_column]), *aliased_columns(**offset_exprs)
    )


def _global_bucket_offsets(
    totals_df: DataFrame, bucket_column: str, count_columns: Sequence[str]
) -> DataFrame:
    """Compute bucket offsets on the driver, since ungrouped totals have only one row per bucket."""
    buckets = collect_bounded(totals_df.orderBy(quoted(bucket_column)), "buckets")
    schema = totals_df.select(quoted(bucket_column)).schema.toDDL()
    for name in count_columns:
        schema += (
            f", _before_{name} bigint, _total_{name} bigint, _previous_{name} bigint"
        )
        offset = 0
        total = sum(row[f"_sum_{name}"] for row in buckets)
        last_value = None
        for row in buckets:
            row |= {
                f"_before_{name}": offset,
                f"_total_{name}": total,
                f"_previous_{name}": last_value,
            }
            offset = offset + row[f"_sum_{name}"]
            last_value = row[f"_last_{name}"]
    return records_to_dataframe(totals_df.sparkSession, buckets, schema)


def apply_to_summaries(
    summaries_df: DataFrame,
    by: Sequence[str],
    func: Callable[..., Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Apply a NumPy function to each group after Spark has aggregated it to a bounded size.

    ``func`` receives each column not in ``by`` as a keyword argument holding an array, and returns
    the columns defined by ``schema``.
    """
    value_columns = [name for name in summaries_df.columns if name not in by]
    output_schema = StructType(
        [*(summaries_df.schema[name] for name in by), *StructType.fromDDL(schema)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        result = func(**{name: group[name].to_numpy() for name in value_columns})
        num_rows = len(next(iter(result.values())))
        group_keys = {name: pa.repeat(group[name][0], num_rows) for name in by}
        return pa.table({**group_keys, **result}, arrow_schema)

    return summaries_df.groupBy(*quote_identifiers(by)).applyInArrow(
        apply_to_group, output_schema
    )
