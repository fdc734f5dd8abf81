"""Principal component analysis of imputed, z-scored columns using MLlib."""

import bisect
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.sql import DataFrame

from cohortkit.functions.expressions import (
    quote_identifiers,
    balanced_sum,
    literal,
    codegen_split_constant,
)
from cohortkit.models.features import FeatureEncoder
from cohortkit.models.linear import with_scaled_features

_EPSILON = 1e-12


@dataclass(frozen=True)
class PcaModel:
    """All unit-length principal axes in descending variance order, with their explained variance ratios."""

    encoder: FeatureEncoder
    directions: Sequence[Sequence[float]]
    explained: Sequence[float]

    @property
    def cumulative(self) -> list[float]:
        return np.minimum(np.cumsum(self.explained), 1).tolist()

    def components_for(self, variance_ratio: float) -> int:
        """Return the minimum number of components that explain at least this fraction of the variance."""
        return min(
            bisect.bisect_left(self.cumulative, variance_ratio) + 1, len(self.explained)
        )

    def transform(self, df: DataFrame, num_components: int = 2) -> DataFrame:
        """Project raw rows onto the principal components, adding columns ``pc1``, ``pc2`` and so on."""
        if not 0 < num_components <= len(self.directions):
            raise ValueError(
                f"There are {len(self.directions)} components, not {num_components}"
            )
        scaled_df, feature_cols = with_scaled_features(df, self.encoder)
        projections = []
        for k, direction in enumerate(self.directions[:num_components], start=1):
            terms = [
                f"{column} * {literal(loading)}"
                for column, loading in zip(feature_cols, direction)
            ]
            projections.append(
                f"{codegen_split_constant(0.0, feature_cols[0])} + {balanced_sum(terms)} AS pc{k}"
            )
        return scaled_df.selectExpr(*quote_identifiers(df.columns), *projections)


def fit_pca(df: DataFrame, encoder: FeatureEncoder) -> PcaModel:
    """Fit all components once; lower-dimensional projections use the leading ones.

    The encoder must be fitted on the same data, since its z-scores provide the centring. Each
    component's sign is chosen so that its largest absolute loading (the first on ties) is positive.
    """
    if encoder.scaling != "zscore" or encoder.categories:
        raise ValueError("Principal components need z-scored numeric features")
    if not any(feature.deviation for feature in encoder.numeric):
        raise ValueError("Principal components need a feature that varies")
    vectors_df = encoder.with_vector(df, "_features").select("_features")
    mllib_model = PCA(k=len(encoder.numeric), inputCol="_features").fit(vectors_df)
    directions = mllib_model.pc.toArray().T
    abs_loadings = np.abs(directions)
    max_loading_idx = (
        abs_loadings >= abs_loadings.max(axis=1, keepdims=True) - _EPSILON
    ).argmax(axis=1)
    signs = np.sign(directions[np.arange(len(directions)), max_loading_idx])
    variance_ratios = mllib_model.explainedVariance.toArray()
    variance_ratios = np.where(variance_ratios >= _EPSILON, variance_ratios, 0)
    return PcaModel(
        encoder, (directions * signs[:, None]).tolist(), variance_ratios.tolist()
    )
