"""K-means clustering and a two-component PCA projection that share the same feature scaling."""

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortkit.models.features import FeatureEncoder, NumericFeature
from cohortkit.models.kmeans import KMeansModel
from cohortkit.models.pca import PcaModel


@dataclass(frozen=True)
class Segmentation:
    encoder: FeatureEncoder
    centres: Sequence[Sequence[float]]
    directions: Sequence[Sequence[float]]
    explained: Sequence[float]

    @classmethod
    def of(
        cls, centres: Sequence[Sequence[float]], pca_model: PcaModel
    ) -> "Segmentation":
        """Build a segmentation. Features with zero training variance have no scale and always encode to 0."""
        pca_encoder = pca_model.encoder
        numeric = [
            f if f.deviation else NumericFeature(f.name, f.missing)
            for f in pca_encoder.numeric
        ]
        encoder = dataclasses.replace(pca_encoder, numeric=numeric)
        return cls(encoder, centres, pca_model.directions[:2], pca_model.explained[:2])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``cluster``, ``squared_distance``, ``pc1`` and ``pc2`` columns to raw rows."""
        clustered_df = KMeansModel(self.encoder, self.centres).transform(df)
        return PcaModel(self.encoder, self.directions, self.explained).transform(
            clustered_df
        )
