"""Category vocabularies and integer encoding for categorical columns.

A vocabulary is collected to the driver only if its cardinality and byte size are within limits.
Larger ones stay distributed as lookup tables and are applied with a join. Both representations
retain every value and assign the same codes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.expressions import array, aliased_columns, quoted, string_array
from cohortkit.operators.columns import unpivot_text
from cohortkit.operators.groups import running_totals
from cohortkit.operators.subsets import MEMBERSHIP, count_per_subset
from cohortkit.runtime import (
    checkpoint_to_shared_dir,
    records_to_dataframe,
    collect_single_row,
    persisted,
)

# Maximum cardinality for inlining in the query plan, collecting to the driver, and broadcast joins.
INLINE_VALUES = 128
LISTED_VALUES = 10_000
BROADCAST_VALUES = 200_000

LISTED_BYTES = 8 << 20


@dataclass(frozen=True, eq=False)
class ValueTable:
    """A distributed vocabulary, stored in ``rows`` as columns ``value``, ``code`` and ``place``.

    The table holds the non-null values of all subsets that were fitted together, and ``place`` is
    their global index. Values unseen in this subset have code -1. ``size`` is the number of codes.
    """

    rows: DataFrame
    size: int
    null_code: int

    def __len__(self) -> int:
        return self.size

    def __iter__(self) -> Iterator[str | None]:
        """Collect the values to the driver in code order. Only needed to name one-hot columns."""
        vocabulary_df = self.rows.filter("code >= 0").orderBy("code").select("value")
        values = vocabulary_df.toArrow()["value"].to_pylist()
        return iter(values + [None] * (self.size - len(values)))


@dataclass(frozen=True)
class CategoryFeature:
    """A categorical column's vocabulary in code order. A None entry represents the null category."""

    name: str
    values: Sequence[str | None] | ValueTable
    fill: str | None = None

    @classmethod
    def common_to(cls, features: Sequence["CategoryFeature"]) -> "CategoryFeature":
        """Merge the vocabularies of features fitted together on one column, with null last."""
        name = features[0].name
        first_vocab = features[0].values
        if isinstance(first_vocab, ValueTable):
            size = first_vocab.rows.count()
            return cls(
                name,
                ValueTable(
                    first_vocab.rows.withColumn("code", F.col("place")), size + 1, size
                ),
            )
        return cls(
            name,
            [
                *sorted(
                    {value for feature in features for value in feature.values} - {None}
                ),
                None,
            ],
        )

    @property
    def null_code(self) -> int:
        if isinstance(self.values, ValueTable):
            return self.values.null_code
        return self.values.index(self.fill) if self.fill in self.values else -1

    def codes_of(self, merged: "CategoryFeature") -> np.ndarray:
        """Map each code in the ``merged`` vocabulary to this feature's code, or -1 if unseen."""
        if isinstance(self.values, ValueTable):
            codes = (
                self.values.rows.select("place", "code")
                .toArrow()
                .sort_by("place")["code"]
            )
        else:
            code_by_value = {value: code for code, value in enumerate(self.values)}
            codes = [code_by_value.get(value, -1) for value in merged.values[:-1]]
        return np.append(codes, self.null_code).astype(int)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table from each known non-null ``value`` to its ``code``."""
        if isinstance(self.values, ValueTable):
            return self.values.rows.filter("code >= 0").select("value", "code")
        records = (
            {"value": value, "code": code} for code, value in enumerate(self.values)
        )
        return records_to_dataframe(spark, records, "value string, code int").filter(
            "value IS NOT NULL"
        )


def with_codes(
    rows: DataFrame, features: Sequence[CategoryFeature]
) -> tuple[DataFrame, list[str]]:
    """Return ``rows`` with any required lookups joined, and a SQL expression encoding each feature."""
    expressions = []
    for index, feature in enumerate(features):
        value_expr = f"string({quoted(feature.name)})"
        size = len(feature.values)
        if size <= INLINE_VALUES and not isinstance(feature.values, ValueTable):
            code_expr = (
                f"int(array_position({string_array(feature.values)}, {value_expr})) - 1"
            )
        else:
            # Hash the join key so that lookup rows have a fixed width regardless of value length.
            lookup_df = feature.table(rows.sparkSession).selectExpr(
                "unhex(sha2(value, 256))", "code"
            )
            rows = join_lookup(
                rows,
                f"unhex(sha2({value_expr}, 256))",
                lookup_df,
                size,
                f"_code_{index}",
            )
            code_expr = f"coalesce(_code_{index}, -1)"
        expressions.append(f"nvl2({value_expr}, {code_expr}, {feature.null_code})")
    return rows, expressions


def join_lookup(
    rows: DataFrame, key: str, lookup_df: DataFrame, size: int, output: str
) -> DataFrame:
    """Left join a (key, value) lookup table on the ``key`` expression, adding its value as ``output``.

    ``size`` is the number of lookup rows, which must be fixed-width. Small tables are broadcast.
    Large ones use a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    lookup_df = lookup_df.toDF("_entry", output)
    strategy = "broadcast" if size <= BROADCAST_VALUES else "merge"
    return rows.join(lookup_df.hint(strategy), F.expr(f"{key} = _entry"), "left").drop(
        "_entry"
    )


@dataclass(frozen=True)
class CategoryRule:
    """Options for fitting a vocabulary: null handling, an optional fixed order and a minimum count."""

    name: str
    fills: bool
    keeps_null: bool
    order: Sequence[str] | None = None
    min_count: int = 1

    def from_list(
        self, counts: dict[str | None, Sequence[int]], subset: int
    ) -> CategoryFeature:
        frequencies = {
            value: n[subset]
            for value, n in counts.items()
            if n[subset] >= self.min_count
        }
        values = sorted(value for value in frequencies if value is not None)
        fill = max(values, key=frequencies.get, default=None) if self.fills else None
        return self._feature(
            values + [None] * (self.keeps_null and None in frequencies), fill
        )

    def from_table(self, counts: DataFrame, subsets: int) -> list[CategoryFeature]:
        """Assign codes for all subsets in one sort, collecting only each one's cardinality and mode."""
        flags = {
            f"known_{s}": f"bigint(sizes[{s}] >= {self.min_count})"
            for s in range(subsets)
        }
        # Range partition boundaries are resampled on every execution. Checkpoint to keep them stable.
        ranged_df = counts.filter("value IS NOT NULL").repartitionByRange("value")
        ranged_df = checkpoint_to_shared_dir(
            ranged_df.select(
                "*", *aliased_columns(stretch="spark_partition_id()", one="1L", **flags)
            )
        )
        codes_expr = array(f"int(if({flag} = 1, {flag}_before, -1))" for flag in flags)
        indexed_df = running_totals(ranged_df, [], "stretch", "value", ["one", *flags])
        codes_df = checkpoint_to_shared_dir(
            indexed_df.select(
                "value",
                "sizes",
                *aliased_columns(place="int(one_before)", codes=codes_expr),
            )
        )
        null_counts = next(
            (row.sizes for row in counts.filter("value IS NULL").take(1)), [0] * subsets
        )
        summary_expr = array(
            f"struct(count_if(codes[{s}] >= 0) AS size, min(if(codes[{s}] >= 0,"
            f" struct(-sizes[{s}] AS rarity, codes[{s}] AS code, value), NULL)) AS mode)"
            for s in range(subsets)
        )
        features = []
        for subset, summary in enumerate(
            collect_single_row(codes_df.agg(*aliased_columns(each=summary_expr)))[
                "each"
            ]
        ):
            size = summary["size"]
            mode = summary["mode"] if self.fills else None
            has_null = self.keeps_null and null_counts[subset] >= self.min_count
            null_code = mode["code"] if mode else size if has_null else -1
            vocabulary_df = codes_df.selectExpr(
                "value", f"codes[{subset}] AS code", "place"
            )
            values = ValueTable(vocabulary_df, size + has_null, null_code)
            features.append(self._feature(values, mode and mode["value"]))
        return features

    def _feature(
        self, values: Sequence[str | None] | ValueTable, fill: str | None
    ) -> CategoryFeature:
        feature = CategoryFeature(self.name, values, fill)
        return (
            feature if self.order is None else replace(feature, values=list(self.order))
        )


def learn_categories(
    rows: DataFrame, rules: Sequence[CategoryRule], subsets: int
) -> dict[str, list[CategoryFeature]]:
    """Fit one feature per column and subset. ``rows`` must include the membership bitmask."""
    if not rules:
        return {}
    grouped = unpivot_text(rows, [rule.name for rule in rules], [MEMBERSHIP]).groupBy(
        "column_index", "value"
    )
    with persisted(
        grouped.agg(*aliased_columns(sizes=count_per_subset(subsets)))
    ) as counts:
        exceeds_limits = (
            f"count(*) > {LISTED_VALUES} OR sum(octet_length(value)) > {LISTED_BYTES}"
        )
        size_check_df = counts.groupBy("column_index").agg(
            *aliased_columns(large=exceeds_limits)
        )
        large_indices = [
            row.column_index for row in size_check_df.take(len(rules)) if row.large
        ]
        collected_counts = [{} for _ in rules]
        for index, value, subset_counts in counts.filter(
            ~F.col("column_index").isin(large_indices)
        ).collect():
            collected_counts[index][value] = subset_counts
        return {
            rule.name: (
                rule.from_table(counts.filter(f"column_index = {index}"), subsets)
                if index in large_indices
                else [
                    rule.from_list(collected_counts[index], subset)
                    for subset in range(subsets)
                ]
            )
            for index, rule in enumerate(rules)
        }
