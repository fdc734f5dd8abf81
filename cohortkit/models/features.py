"""Imputation, scaling and categorical encoding, fitted on training data and applied to any DataFrame.

MLlib's stages would give different results: its median is approximate, its scaler uses the sample
standard deviation, it cannot impute strings, and it orders categories by frequency. They also need
several scans per training set, whereas ``FeatureSpec.fit_subsets`` fits all folds in three scans.
"""

import dataclasses
import itertools
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Literal, get_args

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.expressions import (
    quote_identifiers,
    fill_missing_numeric,
    literal,
    aliased_columns,
    quoted,
    codegen_split_constant,
)
from cohortkit.models.categories import (
    CategoryFeature,
    CategoryRule,
    learn_categories,
    with_codes,
)
from cohortkit.operators.columns import (
    classify_columns,
    unpivot_numeric,
    replace_columns,
    require_columns,
)
from cohortkit.operators.quantiles import MEDIAN, quantiles
from cohortkit.operators.subsets import MEMBERSHIP
from cohortkit.runtime import collect_bounded, run_in_parallel

Scaling = Literal["unscaled", "zscore", "minmax"]


@dataclass(frozen=True)
class NumericFeature:
    """A column's training statistics after imputation. They are None if all values were missing."""

    name: str
    missing: int = 0
    fill: float | None = None
    mean: float | None = None
    deviation: float | None = None
    low: float | None = None
    high: float | None = None

    def shift_and_divisor(self, scaling: Scaling) -> tuple[float, float]:
        """Return the scaling parameters. A zero divisor becomes 1, so a constant column scales to 0."""
        if scaling == "unscaled" or self.mean is None:
            return 0.0, 1.0
        if scaling == "zscore":
            return self.mean, self.deviation or 1.0
        return self.low, (self.high - self.low) or 1.0

    def scaled(self, scaling: Scaling) -> str:
        """Return a SQL expression that imputes and scales the column.

        If the column had no training values, z-scores are 0 and min-max values are null.
        """
        if scaling == "unscaled":
            return fill_missing_numeric(self.name, self.fill)
        if self.mean is None:
            return "0D" if scaling == "zscore" else "double(NULL)"
        shift, divisor = self.shift_and_divisor(scaling)
        return f"(({fill_missing_numeric(self.name, self.fill)} - {literal(shift)}) / {literal(divisor)})"


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted feature transformer. Output order is numeric, one-hot, then ordinal features."""

    scaling: Scaling
    numeric: Sequence[NumericFeature]
    one_hot: Sequence[CategoryFeature] = ()
    ordinal: Sequence[CategoryFeature] = ()

    @classmethod
    def from_dict(cls, state: Mapping[str, Any]) -> "FeatureEncoder":
        return cls(
            state["scaling"],
            [NumericFeature(**feature) for feature in state["numeric"]],
            [CategoryFeature(**feature) for feature in state["one_hot"]],
            [CategoryFeature(**feature) for feature in state["ordinal"]],
        )

    def with_values(self, mapper: Callable[[int, Any], Any]) -> "FeatureEncoder":
        """Return a copy with each categorical feature's values replaced by ``mapper(index, values)``."""
        updated = [
            dataclasses.replace(f, values=mapper(i, f.values))
            for i, f in enumerate(self.categories)
        ]
        num_one_hot = len(self.one_hot)
        return dataclasses.replace(
            self, one_hot=updated[:num_one_hot], ordinal=updated[num_one_hot:]
        )

    @property
    def categories(self) -> list[CategoryFeature]:
        return [*self.one_hot, *self.ordinal]

    @property
    def columns(self) -> list[str]:
        return [feature.name for feature in (*self.numeric, *self.categories)]

    @property
    def indicator_names(self) -> list[str]:
        """One-hot column names, formatted as ``<column>_<value>``.

        Spark column names are case-insensitive, so any that collide ignoring case get a numeric suffix.
        """
        names: dict[str, str] = {}
        for feature in self.one_hot:
            for value in feature.values:
                base_name = f"{feature.name}_{'null' if value is None else value}"
                suffixed = (f"{base_name}#{suffix}" for suffix in itertools.count(2))
                name = next(
                    n
                    for n in itertools.chain([base_name], suffixed)
                    if n.lower() not in names
                )
                names[name.lower()] = name
        return list(names.values())

    @property
    def feature_names(self) -> list[str]:
        numeric = [f.name for f in self.numeric]
        ordinal = [f.name for f in self.ordinal]
        return [*numeric, *self.indicator_names, *ordinal]

    def expressions(self, rows: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return ``rows`` with any required lookups joined, and the SQL to scale or encode each column."""
        require_columns(rows, self.columns)
        rows, code_exprs = with_codes(rows, self.categories)
        scaled_exprs = [feature.scaled(self.scaling) for feature in self.numeric]
        return rows, dict(zip(self.columns, [*scaled_exprs, *code_exprs], strict=True))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Scale numeric columns and replace categorical values with their codes (-1 if unseen)."""
        source_df, exprs = self.expressions(rows)
        return replace_columns(source_df, exprs).selectExpr(
            *quote_identifiers(rows.columns)
        )

    def feature_table(
        self, rows: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
    ) -> DataFrame:
        """Return the ``feature_names`` columns between the ``before`` and ``after`` passthrough columns."""
        exprs = [
            *(quoted(feature.name) for feature in self.numeric),
            *(
                f"int({quoted(feature.name)} = {code})"
                for feature in self.one_hot
                for code in range(len(feature.values))
            ),
            *(quoted(feature.name) for feature in self.ordinal),
        ]
        # Multiplying by 1 preserves the value and only affects code generation for this wide projection.
        exprs[0] += f" * int({codegen_split_constant(1, exprs[0])})"
        features_df = self.transform(rows).selectExpr(
            *quote_identifiers(before), *exprs, *quote_identifiers(after)
        )
        return features_df.toDF(*before, *self.feature_names, *after)

    def with_vector(self, rows: DataFrame, output_col: str = "features") -> DataFrame:
        """Add the features as an MLlib vector, which is sparse if there are many one-hot indicators."""
        source_df, exprs = self.expressions(rows)
        aliases = {name: f"_slot_{index}" for index, name in enumerate(exprs)}
        columns = {
            name: F.expr(f"coalesce({exprs[name]}, 0) AS {aliases[name]}")
            for name in aliases
        }
        for feature in self.one_hot:
            # Map unseen values to an extra last code, which OneHotEncoder encodes as all zeros.
            num_codes = len(feature.values) + 1
            metadata = {"ml_attr": {"type": "nominal", "num_vals": num_codes}}
            code_col = F.expr(f"pmod({exprs[feature.name]}, {num_codes})")
            columns[feature.name] = code_col.alias(
                f"{aliases[feature.name]}_code", metadata=metadata
            )
        staged_df = source_df.select("*", *columns.values())
        one_hot_cols = [
            aliases[feature.name] for feature in self.one_hot if feature.values
        ]
        if one_hot_cols:
            encoder = OneHotEncoder(
                inputCols=[f"{c}_code" for c in one_hot_cols], outputCols=one_hot_cols
            )
            staged_df = encoder.fit(staged_df).transform(staged_df)
        input_cols = [alias for alias in aliases.values() if alias in staged_df.columns]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=output_col
        ).transform(staged_df)
        return assembled_df.selectExpr(*quote_identifiers([*rows.columns, output_col]))


@dataclass(frozen=True)
class FeatureSpec:
    """The feature columns and their preprocessing options.

    Missing numeric values are imputed with the exact median unless ``fill_numeric`` is False.
    Missing strings are imputed with the mode (the lowest value on ties). If ``fill_text`` is False,
    null is a separate one-hot category and has ordinal code -1. Codes are assigned in code-point
    order, or in the order given by ``ordinal_orders``.

    Vocabularies include every training value regardless of cardinality, unless ``min_count`` is
    raised. Values that occur fewer times are then treated as unseen.
    """

    numeric: Sequence[str] = ()
    one_hot: Sequence[str] = ()
    ordinal: Sequence[str] = ()
    scaling: Scaling = "zscore"
    fill_numeric: bool = True
    fill_text: bool = True
    ordinal_orders: Mapping[str, Sequence[str]] = field(default_factory=dict)
    min_count: int = 1

    def __post_init__(self) -> None:
        if not self.columns:
            raise ValueError("There are no feature columns")
        if self.min_count < 1:
            raise ValueError("min_count must be at least 1")
        if self.scaling not in get_args(Scaling):
            raise ValueError(f"Unknown scaling {self.scaling!r}")

    @classmethod
    def by_type(cls, rows: DataFrame, exclude: Iterable[str]) -> "FeatureSpec":
        """Infer a spec that scales numeric columns and one-hot encodes the rest, skipping ``exclude``."""
        features_df = rows.drop(*exclude)
        numeric_cols = classify_columns(features_df).numeric
        return cls(
            numeric_cols,
            tuple(name for name in features_df.columns if name not in numeric_cols),
        )

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.one_hot, *self.ordinal]

    def check(self, rows: DataFrame, target: str) -> None:
        """Raise if a required column is missing or the target is also a feature (target leakage)."""
        if target in self.columns:
            raise ValueError(f"The target {target} is among the features")
        require_columns(rows, [*self.columns, target])

    def fit(self, rows: DataFrame) -> FeatureEncoder:
        return self.fit_subsets(
            rows.select("*", *aliased_columns(**{MEMBERSHIP: "1L"})), 1
        )[0]

    def fit_subsets(self, rows: DataFrame, num_subsets: int) -> list[FeatureEncoder]:
        """Fit an independent encoder on each subset. ``rows`` must include the membership bitmask."""
        require_columns(rows, self.columns)
        medians, moments, categories = run_in_parallel(
            rows.sparkSession,
            lambda: _medians(
                rows, self.numeric if self.fill_numeric else (), num_subsets
            ),
            lambda: _moments(rows, self.numeric),
            lambda: learn_categories(rows, self._category_rules(), num_subsets),
        )
        return [
            FeatureEncoder(
                self.scaling,
                [
                    _build_numeric_feature(
                        name, subset, moments[name], medians.get((name, subset))
                    )
                    for name in self.numeric
                ],
                [categories[name][subset] for name in self.one_hot],
                [categories[name][subset] for name in self.ordinal],
            )
            for subset in range(num_subsets)
        ]

    def _category_rules(self) -> list[CategoryRule]:
        return [
            CategoryRule(
                name,
                fills=self.fill_text,
                keeps_null=not self.fill_text and name in self.one_hot,
                order=self.ordinal_orders.get(name),
                min_count=self.min_count,
            )
            for name in (*self.one_hot, *self.ordinal)
        ]


def _medians(
    rows: DataFrame, columns: Sequence[str], num_subsets: int
) -> dict[tuple[str, int], float]:
    if not columns:
        return {}
    medians_df = quantiles(rows, columns, MEDIAN, subsets=num_subsets)
    return {
        (columns[row.column_index], row.subset): row.median
        for row in medians_df.take(len(columns) * num_subsets)
    }


def _moments(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, list[dict[str, Any]]]:
    """Compute partial moments per column and membership bitmask, to be merged for each subset."""
    partials = defaultdict(list)
    if columns:
        moments_df = (
            unpivot_numeric(rows, columns, [MEMBERSHIP])
            .groupBy("column_index", MEMBERSHIP)
            .agg(
                *aliased_columns(
                    size="count(*)",
                    n="count(value)",
                    mean="avg(value)",
                    variance="var_pop(value)",
                    low="min(value)",
                    high="max(value)",
                )
            )
        )
        for record in collect_bounded(moments_df, "combinations of training sets"):
            partials[columns[record["column_index"]]].append(record)
    return partials


def _build_numeric_feature(
    name: str, subset: int, partials: Sequence[Mapping[str, Any]], fill: float | None
) -> NumericFeature:
    """Merge a subset's partial moments. Imputed values form one extra partial, avoiding a second scan."""
    partials = [p for p in partials if p[MEMBERSHIP] >> subset & 1]
    feature = NumericFeature(name, sum(p["size"] - p["n"] for p in partials), fill)
    partials = [p for p in partials if p["n"]]
    if not partials:
        return feature
    low = min(p["low"] for p in partials)
    high = max(p["high"] for p in partials)
    if fill is not None:
        partials.append({"n": feature.missing, "mean": fill, "variance": 0.0})
    n = sum(p["n"] for p in partials)
    mean = math.fsum(p["n"] * p["mean"] for p in partials) / n
    sum_squares = math.fsum(
        p["n"] * (p["variance"] + (p["mean"] - mean) ** 2) for p in partials
    )
    mean, stddev = (low, 0.0) if low == high else (mean, math.sqrt(sum_squares / n))
    return dataclasses.replace(feature, mean=mean, deviation=stddev, low=low, high=high)
