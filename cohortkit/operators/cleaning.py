"""Deduplication, range validation and missing value imputation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortkit.functions.expressions import (
    quote_identifiers,
    fill_missing_numeric,
    literal,
    aliased_columns,
    double_array,
    quoted,
    codegen_split_constant,
)
from cohortkit.operators.columns import (
    column_name,
    add_missing_summary_rows,
    nan_to_null,
    unpivot_numeric,
    replace_columns,
    require_columns,
)
from cohortkit.operators.quantiles import column_medians
from cohortkit.runtime import run_in_parallel, records_to_dataframe, collect_single_row

COPY_COUNT = "_copies"
FINGERPRINT_COLUMNS = ("_fingerprint_high", "_fingerprint_low")

_AUDIT_SCHEMA = """
    column_name string, missing_raw bigint, prefilled bigint, prefill_value double,
    out_of_range bigint, filled bigint, fill_value double, missing_after bigint,
    raw_rows bigint, duplicates_before bigint, duplicates_after bigint
"""


@dataclass(frozen=True)
class ValidRange:
    """The inclusive range of valid values for a column."""

    low: float = float("-inf")
    high: float = float("inf")

    def valid_or(self, column: str, default: float | None) -> str:
        """Build an expression for the column as a double if it is in range, else ``default``.

        NaN is never in range, because Spark orders it above all other values.
        """
        value_expr = f"double({quoted(column)})"
        low = literal(float(self.low))
        high = literal(float(self.high))
        return f"if({value_expr} >= {low} AND {value_expr} <= {high}, {value_expr}, {literal(default)})"


RangeRules = Mapping[str, ValidRange]


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of the given columns."""
    require_columns(df, columns)
    return df.dropna(subset=quote_identifiers(columns))


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count. Null and NaN are treated as equal."""
    grouped = nan_to_null(df).groupBy(*quote_identifiers(df.columns))
    return grouped.agg(*aliased_columns(**{COPY_COUNT: "count(*)"}))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows after converting NaN to null."""
    return nan_to_null(df).distinct()


def with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a 128-bit row hash, so that duplicates can be found without shuffling entire rows.

    Null and NaN are treated as equal. The collision probability for a trillion rows is about 1 in 10^15.
    """
    columns = quote_identifiers(df.columns)
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    hash_exprs = {
        name: f"xxhash64({codegen_split_constant(seed, columns[0])}, {hash_inputs})"
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    }
    return nan_to_null(df).select("*", *aliased_columns(**hash_exprs))


def count_duplicates(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total (``n_rows``), distinct (``n_versions``) and duplicate (``n_repeats``) rows per group."""
    fingerprint_counts_df = (
        with_fingerprint(df)
        .groupBy(*quote_identifiers(by), *FINGERPRINT_COLUMNS)
        .count()
    )
    total_expr = "coalesce(sum(count), 0)"
    return fingerprint_counts_df.groupBy(*quote_identifiers(by)).agg(
        *aliased_columns(
            n_rows=total_expr,
            n_versions="count(*)",
            n_repeats=f"{total_expr} - count(*)",
        )
    )


def cell_in_range(
    columns: Sequence[str], rules: RangeRules, value_expr: str = "value"
) -> str:
    """Build a range-check predicate for ``unpivot_numeric`` rows. It is null for missing values."""
    ranges = [rules.get(name, ValidRange()) for name in columns]
    lower_bounds = double_array(rule.low for rule in ranges)
    upper_bounds = double_array(rule.high for rule in ranges)
    return f"({value_expr} >= {lower_bounds}[column_index] AND {value_expr} <= {upper_bounds}[column_index])"


def range_violations(df: DataFrame, rules: RangeRules) -> DataFrame:
    """Count the non-missing and out-of-range values in each column that has a rule."""
    columns = list(rules)
    violation_count_expr = f"count_if(NOT {cell_in_range(columns, rules)})"
    counts_df = (
        unpivot_numeric(df, columns)
        .groupBy("column_index")
        .agg(
            *aliased_columns(
                n_values="count(value)", n_out_of_range=violation_count_expr
            )
        )
        .select(
            *aliased_columns(column_name=column_name(columns)),
            "n_values",
            "n_out_of_range",
        )
    )
    return add_missing_summary_rows(counts_df, columns)


def profile_value_quality(
    df: DataFrame, columns: Sequence[str], rules: RangeRules
) -> DataFrame:
    """Count the missing, out-of-range and valid values in each column.

    Also reports the mean and standard deviation of the valid values. This uses a single aggregation,
    so it supports streaming DataFrames.
    """
    return (
        unpivot_numeric(df, columns)
        .select(
            "*",
            *aliased_columns(valid=f"if({cell_in_range(columns, rules)}, value, NULL)"),
        )
        .groupBy("column_index")
        .agg(
            *aliased_columns(
                column_name=column_name(columns),
                n_missing="count(*) - count(value)",
                n_out_of_range="count(value) - count(valid)",
                n_valid="count(valid)",
                mean="avg(valid)",
                std="stddev_pop(valid)",
            )
        )
        .drop("column_index")
    )


def nullify_out_of_range(df: DataFrame, rules: RangeRules) -> DataFrame:
    """Replace out-of-range values with null, without clipping values or dropping rows."""
    require_columns(df, rules)
    return replace_columns(
        df, {name: rule.valid_or(name, None) for name, rule in rules.items()}
    )


def fill_gaps(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Fill null and NaN values. Columns are cast to double because a median can be fractional."""
    require_columns(df, fill_values)
    return replace_columns(
        df,
        {
            name: fill_missing_numeric(name, value)
            for name, value in fill_values.items()
        },
    )


def fill_missing_text(
    df: DataFrame, fill_values: Mapping[str, str | None]
) -> DataFrame:
    """Fill nulls in string columns. Empty strings are left unchanged."""
    require_columns(df, fill_values)
    return replace_columns(
        df,
        {
            name: f"coalesce({quoted(name)}, {literal(value)})"
            for name, value in fill_values.items()
        },
    )


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with each column's exact median over the whole DataFrame."""
    return fill_gaps(df, column_medians(df, columns))


@dataclass(frozen=True)
class Cleaner:
    """Prefill selected columns, nullify out-of-range values, then impute remaining missing values.

    Order matters: the prefill medians include out-of-range values, while the fill medians do not.
    """

    prefill_values: Mapping[str, float | None]
    rules: RangeRules
    fill_values: Mapping[str, float | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        prefill_columns: Sequence[str],
        rules: RangeRules,
        fill_columns: Sequence[str],
    ) -> "Cleaner":
        """Compute both sets of medians. This scans ``df`` twice, so cache it if it is expensive."""
        require_columns(df, [*prefill_columns, *rules, *fill_columns])
        prefill_values = column_medians(df, prefill_columns)
        nullified_df = nullify_out_of_range(fill_gaps(df, prefill_values), rules)
        return cls(prefill_values, rules, column_medians(nullified_df, fill_columns))

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [*self.rules, *self.fill_values])
        cleaning_exprs = {
            name: fill_missing_numeric(name, value)
            for name, value in self.fill_values.items()
        }
        for name, rule in self.rules.items():
            cleaning_exprs[name] = rule.valid_or(name, self.fill_values.get(name))
        return replace_columns(fill_gaps(df, self.prefill_values), cleaning_exprs)

    def audit(self, deduplicated_df: DataFrame) -> DataFrame:
        """Report what each cleaning step finds and changes in each imputed column.

        Expects the output of ``deduplicate_with_counts``.
        """
        spark = deduplicated_df.sparkSession
        step_counts, distinct_after = run_in_parallel(
            spark,
            lambda: self._gaps_by_step(deduplicated_df).take(len(self.fill_values)),
            lambda: collect_single_row(
                count_duplicates(self.transform(deduplicated_df.drop(COPY_COUNT)))
            )["n_versions"],
        )
        counts_by_column = {row.column_name: row.asDict() for row in step_counts}
        records = (
            self._audit_record(name, counts_by_column.get(name, {}), distinct_after)
            for name in self.fill_values
        )
        return records_to_dataframe(spark, records, _AUDIT_SCHEMA)

    def _gaps_by_step(self, deduplicated_df: DataFrame) -> DataFrame:
        columns = list(self.fill_values)
        prefill_array = double_array(
            [self.prefill_values.get(name) for name in columns]
        )
        in_range = cell_in_range(columns, self.rules, "prefilled_value")
        return (
            unpivot_numeric(deduplicated_df, columns, [COPY_COUNT])
            .selectExpr(
                "*",
                f"coalesce(value, {prefill_array}[column_index]) AS prefilled_value",
            )
            .groupBy("column_index")
            .agg(
                *aliased_columns(
                    column_name=column_name(columns),
                    raw_rows=f"sum({COPY_COUNT})",
                    rows="count(*)",
                    missing_raw=f"sum(if(value IS NULL, {COPY_COUNT}, 0))",
                    prefilled="count(prefilled_value) - count(value)",
                    still_missing="count(*) - count(prefilled_value)",
                    blanked=f"count_if(NOT {in_range})",
                )
            )
        )

    def _audit_record(
        self, name: str, counts: Mapping[str, int], distinct_after: int
    ) -> dict:
        distinct_before = counts.get("rows", 0)
        raw_rows = counts.get("raw_rows", 0)
        prefilled = counts.get("prefilled", 0)
        out_of_range = counts.get("blanked", 0)
        missing = counts.get("still_missing", 0) + out_of_range
        filled = 0 if self.fill_values[name] is None else missing
        return {
            "column_name": name,
            "missing_raw": counts.get("missing_raw", 0),
            "prefilled": prefilled,
            "prefill_value": self.prefill_values[name] if prefilled else None,
            "out_of_range": out_of_range,
            "filled": filled,
            "fill_value": self.fill_values[name] if filled else None,
            "missing_after": missing - filled,
            "raw_rows": raw_rows,
            "duplicates_before": raw_rows - distinct_before,
            "duplicates_after": distinct_before - distinct_after,
        }
