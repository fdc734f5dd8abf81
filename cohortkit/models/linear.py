"""Design matrix construction and SQL scoring shared by logistic and least-squares models."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.expressions import (
    quote_identifiers,
    balanced_sum,
    literal,
    number,
    double_array,
    quoted,
    codegen_split_constant,
)
from cohortkit.models.categories import CategoryFeature, join_lookup, with_codes
from cohortkit.models.features import FeatureEncoder
from cohortkit.operators.metrics import PREDICTION

# Columns above this cardinality are "wide": their indicators are excluded from the dense design matrix.
DENSE_VALUES = 128
# Cross products of the first wide column and the dense columns are summed only if within this limit.
COUPLED_PRODUCTS = 1 << 18
# Columns with more weights than this use a lookup join instead of literals in the query plan.
INLINE_WEIGHTS = 10_000


@dataclass(frozen=True)
class LinearModel:
    """A linear model bundled with its encoder. It takes raw rows, so preprocessing is always applied."""

    encoder: FeatureEncoder
    weights: Sequence[float]
    intercept: float
    logistic: bool = False

    def weights_by_column(self) -> dict[str, list[float]]:
        """Return each column's weights: one per category in code order if one-hot, otherwise just one."""
        sizes = {feature.name: len(feature.values) for feature in self.encoder.one_hot}
        weights = iter(self.weights)
        return {
            name: list(itertools.islice(weights, sizes.get(name, 1)))
            for name in self.encoder.columns
        }

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``score`` and ``prediction`` for a logistic model, or ``estimate`` otherwise."""
        source_df, feature_exprs = self.encoder.expressions(rows)
        one_hot = {feature.name for feature in self.encoder.one_hot}
        weights = self.weights_by_column()
        terms = [
            codegen_split_constant(self.intercept, quoted(self.encoder.columns[0]))
        ]
        for index, (name, expr) in enumerate(feature_exprs.items()):
            col_weights = weights[name]
            if name not in one_hot:
                terms.append(f"{literal(col_weights[0])} * coalesce({expr}, 0)")
            elif len(col_weights) <= INLINE_WEIGHTS:
                terms.append(f"{double_array([0.0, *col_weights])}[{expr} + 1]")
            else:
                lookup_df = weight_table(rows.sparkSession, col_weights)
                source_df = join_lookup(
                    source_df, expr, lookup_df, len(col_weights), f"_weight_{index}"
                )
                terms.append(f"coalesce(_weight_{index}, 0)")
        margin = balanced_sum(terms)
        input_cols = quote_identifiers(rows.columns)
        if not self.logistic:
            return source_df.selectExpr(*input_cols, f"{margin} AS estimate")
        scored_df = source_df.selectExpr(
            *input_cols, f"1 / (1 + exp(-{margin})) AS score"
        )
        return scored_df.selectExpr("*", f"{PREDICTION} AS prediction")


def weight_table(spark: SparkSession, weights: Sequence[float]) -> DataFrame:
    """Build a lookup table from category ``code`` to ``weight``."""
    columns = {
        "code": np.arange(len(weights), dtype=np.int32),
        "weight": np.array(weights, float),
    }
    return spark.createDataFrame(pa.table(columns))


def with_scaled_features(
    rows: DataFrame, encoder: FeatureEncoder
) -> tuple[DataFrame, list[str]]:
    """Append scaled feature columns and return the DataFrame with the new column names."""
    source_df, feature_exprs = encoder.expressions(rows)
    columns = {
        f"_axis_{index}": expr for index, expr in enumerate(feature_exprs.values())
    }
    return source_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in columns.items())
    ), list(columns)


class DesignLayout:
    """Converts a block of raw numeric values and shared category codes into one encoder's features.

    Coefficients are laid out as the ``dense`` columns of the matrix, ending with the intercept,
    followed by the indicators of the wide columns. The first ``coupled`` indicators belong to one
    column, so they are mutually exclusive.
    """

    def __init__(
        self, encoder: FeatureEncoder, shared: Sequence[CategoryFeature]
    ) -> None:
        numeric = encoder.numeric
        scales = np.reshape(
            [f.shift_and_divisor(encoder.scaling) for f in numeric], (-1, 2)
        )
        fill_values = np.array([feature.fill for feature in numeric], dtype=float)[
            :, None
        ]
        is_fitted = np.array([feature.mean is not None for feature in numeric])[:, None]
        self.shifts = scales[:, :1]
        self.factors = is_fitted / scales[:, 1:]
        self.scaled_fills = np.nan_to_num((fill_values - self.shifts) * self.factors)
        self.own_codes = [
            np.append(feature.codes_of(shared_feature), -1)
            for feature, shared_feature in zip(encoder.categories, shared, strict=True)
        ]
        sizes = dict(enumerate(len(feature.values) for feature in encoder.one_hot))
        self.wide = {
            index: size for index, size in sizes.items() if size > DENSE_VALUES
        }
        self.narrow = {
            index: size for index, size in sizes.items() if size <= DENSE_VALUES
        }
        self.ordinal = range(len(sizes), len(self.own_codes))
        self.width = len(numeric) + sum(sizes.values()) + len(self.ordinal) + 1
        self.dense = self.width - sum(self.wide.values())
        first_wide_size = next(iter(self.wide.values()), 0)
        self.coupled = (
            first_wide_size if first_wide_size * self.dense <= COUPLED_PRODUCTS else 0
        )

    def matrix(self, block: np.ndarray) -> np.ndarray:
        scaled = (block.T[: len(self.shifts)] - self.shifts) * self.factors
        np.copyto(scaled, self.scaled_fills, where=np.isnan(scaled))
        one_hot = (
            np.arange(n)[:, None] == self._codes(block, i)
            for i, n in self.narrow.items()
        )
        ordinal = (self._codes(block, index) for index in self.ordinal)
        return np.vstack([scaled, *one_hot, *ordinal, np.ones(len(block))]).T

    def wide_entries(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and coefficient indices of the wide columns' non-zero indicators."""
        entries = [np.empty((2, 0), dtype=int)]
        offset = self.dense
        for index, size in self.wide.items():
            codes = self._codes(block, index)
            known_rows = np.flatnonzero(codes >= 0)
            entries.append([known_rows, offset + codes[known_rows]])
            offset += size
        return tuple(np.hstack(entries))

    def model(
        self, encoder: FeatureEncoder, coefficients: np.ndarray, *, logistic: bool
    ) -> LinearModel:
        """Build a model with the coefficients restored to the encoder's feature order."""
        dense, wide = (
            iter(part.tolist()) for part in np.split(coefficients, [self.dense])
        )
        weights = [next(dense) for _ in encoder.numeric]
        for index, feature in enumerate(encoder.one_hot):
            weights += itertools.islice(
                wide if index in self.wide else dense, len(feature.values)
            )
        *ordinal, intercept = dense
        return LinearModel(encoder, weights + ordinal, intercept, logistic)

    def _codes(self, block: np.ndarray, index: int) -> np.ndarray:
        return self.own_codes[index].take(
            block[:, len(self.shifts) + index].astype(int)
        )


def shared_inputs(
    rows: DataFrame, encoders: Sequence[FeatureEncoder]
) -> tuple[DataFrame, list[str], list[DesignLayout]]:
    """Return the DataFrame, block columns and layouts that let encoders of the same columns share a block."""
    by_column = zip(*(encoder.categories for encoder in encoders), strict=True)
    shared = [CategoryFeature.common_to(features) for features in by_column]
    source_df, code_exprs = with_codes(rows, shared)
    numeric_exprs = [number(feature.name) for feature in encoders[0].numeric]
    return (
        source_df,
        [*numeric_exprs, *code_exprs],
        [DesignLayout(encoder, shared) for encoder in encoders],
    )
