"""Silhouette scores (Rousseeuw 1987) computed on a sample using Euclidean distance.

MLlib supports only squared Euclidean and cosine distance, which give different results. Euclidean
distances cannot be pre-aggregated, so the metric is defined on a fixed-size sample. The sample is
broadcast and each task scores a subset of its points, so point pairs are never materialized as rows.

A point in a singleton group scores 0. With only one group the silhouette is null.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.expressions import quote_identifiers, quoted
from cohortkit.operators.blocks import batch_to_matrix, reduce_rows
from cohortkit.runtime import records_to_dataframe

MAX_SAMPLE_SIZE = 50_000

_CHUNK_ROWS = 64


def silhouette_by_group(
    sample_df: DataFrame, columns: Sequence[str], group_column: str
) -> DataFrame:
    """Return ``n``, the mean ``silhouette`` and the ``overall_silhouette`` for each group."""
    table = _collect_sample(sample_df, [group_column, *columns])
    encoded_groups = table[group_column].combine_chunks().dictionary_encode("encode")
    labels = encoded_groups.indices.to_numpy()
    sizes = np.bincount(labels)
    records = [
        {group_column: name, "n": n}
        for name, n in zip(encoded_groups.dictionary.to_pylist(), sizes)
    ]
    if len(sizes) > 1:
        points = batch_to_matrix(table.select(columns)).astype(float)
        (score_sums,) = _sum_silhouette_scores(sample_df.sparkSession, points, [labels])
        for record, mean in zip(records, score_sums / sizes, strict=True):
            record |= {
                "silhouette": mean,
                "overall_silhouette": score_sums.sum() / sizes.sum(),
            }
    group_field = f"{quoted(group_column)} {sample_df.schema[group_column].dataType.simpleString()}"
    schema = f"{group_field}, n bigint, silhouette double, overall_silhouette double"
    return records_to_dataframe(sample_df.sparkSession, records, schema)


def silhouette_of_centres(
    sample_df: DataFrame, columns: Sequence[str], centroid_sets: Sequence[np.ndarray]
) -> list[float | None]:
    """Return the mean silhouette for each set of centroids, computing pairwise distances once."""
    points = batch_to_matrix(_collect_sample(sample_df, columns)).astype(float)
    squared_distances = (
        ((points[:, None] - centroids) ** 2).sum(axis=2) for centroids in centroid_sets
    )
    label_arrays = [
        np.unique(dist.argmin(axis=1), return_inverse=True)[1]
        for dist in squared_distances
    ]
    return [
        score_sums.sum() / len(points) if len(score_sums) > 1 else None
        for score_sums in _sum_silhouette_scores(
            sample_df.sparkSession, points, label_arrays
        )
    ]


def _collect_sample(sample_df: DataFrame, columns: Sequence[str]) -> pa.Table:
    table = (
        sample_df.selectExpr(*quote_identifiers(columns))
        .limit(MAX_SAMPLE_SIZE + 1)
        .toArrow()
    )
    if table.num_rows > MAX_SAMPLE_SIZE:
        raise ValueError(
            f"The silhouette needs a sample of at most {MAX_SAMPLE_SIZE:,} rows"
        )
    return table


def _sum_silhouette_scores(
    spark: SparkSession, points: np.ndarray, label_arrays: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Sum silhouette scores by group for each array of labels."""
    broadcast_sample = spark.sparkContext.broadcast((points, label_arrays))
    end_offsets = np.cumsum([labels.max() + 1 for labels in label_arrays])

    def sum_block_scores(block: np.ndarray) -> np.ndarray:
        points, label_arrays = broadcast_sample.value
        totals = np.zeros(end_offsets[-1])
        for start in range(0, len(block), _CHUNK_ROWS):
            chunk_indices = block[start : start + _CHUNK_ROWS, 0].astype(int)
            distances = _pairwise_distances(points, points[chunk_indices])
            for score_sums, labels in zip(
                np.split(totals, end_offsets[:-1]), label_arrays, strict=True
            ):
                np.add.at(
                    score_sums,
                    labels[chunk_indices],
                    _silhouette_scores(distances, labels, chunk_indices),
                )
        return totals

    return np.split(
        reduce_rows(spark.range(len(points)), ["id"], sum_block_scores),
        end_offsets[:-1],
    )


def _pairwise_distances(points: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    """Return the ``points`` by ``chunk`` distance matrix. Identical points get exactly 0."""
    squared_norm_sums = np.add.outer(np.vecdot(points, points), np.vecdot(chunk, chunk))
    squared_distances = squared_norm_sums - 2 * points @ chunk.T
    return np.sqrt(
        np.where(squared_distances > 1e-14 * squared_norm_sums, squared_distances, 0)
    )


def _silhouette_scores(
    distances: np.ndarray, labels: np.ndarray, chunk_indices: np.ndarray
) -> np.ndarray:
    sizes = np.bincount(labels)
    distance_sums = np.add.reduceat(
        distances[np.argsort(labels, kind="stable")], np.cumsum(sizes) - sizes
    )
    intra_index = (labels[chunk_indices], np.arange(len(chunk_indices)))
    neighbour_counts = sizes[intra_index[0]] - 1
    intra_dist = distance_sums[intra_index] / np.maximum(neighbour_counts, 1)
    distance_sums[intra_index] = np.inf
    inter_dist = (distance_sums / sizes[:, None]).min(axis=0)
    max_dist = np.maximum(intra_dist, inter_dist)
    valid_mask = (neighbour_counts > 0) & (max_dist > 0) & np.isfinite(max_dist)
    return np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros(len(chunk_indices)),
        where=valid_mask,
    )
