"""Feature binning for tree models: rows are encoded as one byte per column and cached in blocks.

Each column has at most 32 bins. Numeric features use approximate quantile bins. Categorical features
use one bin per value, across as many columns as needed, with bin 0 reserved for all other values.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.expressions import quote_identifiers
from cohortkit.functions.hashing import key_hash, random_words, uniform
from cohortkit.models.features import FeatureEncoder
from cohortkit.models.trials import TARGET
from cohortkit.operators.blocks import select_as_doubles

BINS = 32
CODES = "_bins"

# Blocks are already compact. A serialized storage level would decompress and copy them on every pass.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# As in MLlib, bin edges come from a sample of about this size. All rows are then binned for training.
_EDGE_SAMPLE_ROWS = 10_000
_BLOCK_BYTES = 8 << 20
_FULL_PARTITION_BYTES = 24 << 20


class BinnedBlock(NamedTuple):
    """A block's key hashes, labels (boolean if all are 0 or 1) and (columns, rows) bin code matrix."""

    hashes: np.ndarray
    labels: np.ndarray
    codes: np.ndarray


@dataclass(frozen=True)
class Binning:
    """Maps features to bins: numeric and ordinal columns first, split at ``edges``, then categoricals."""

    encoder: FeatureEncoder
    edges: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, encoder: FeatureEncoder, key: str, n_rows: int, seed: int
    ) -> "Binning":
        if not _ordered_feature_names(encoder):
            return cls(encoder, [])
        sample_df = df.filter(
            f"{uniform(key_hash(key, 'edges', seed))} * {n_rows} < {_EDGE_SAMPLE_ROWS}"
        )
        source_df, exprs = encoder.expressions(sample_df)
        values_df = select_as_doubles(
            source_df,
            [f"coalesce({exprs[name]}, 0)" for name in _ordered_feature_names(encoder)],
        )
        return cls(
            encoder,
            [
                _compute_bin_edges(column.to_numpy())
                for column in values_df.toArrow().columns
            ],
        )

    @property
    def features_per_column(self) -> list[int]:
        """Feature count per binned column: one if numeric or ordinal, one per value if categorical."""
        feature_chunks = (
            itertools.batched(range(len(f.values)), BINS - 1)
            for f in self.encoder.one_hot
        )
        return [1] * len(self.edges) + [
            size for chunks in feature_chunks for size in [*map(len, chunks)] or [0]
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a binary column containing each row's bin codes."""
        edges = self.edges
        cardinalities = [len(feature.values) for feature in self.encoder.one_hot]

        @F.arrow_udf("binary")
        def encode_bins(*columns: pa.Array) -> pa.Array:
            values = (column.to_numpy() for column in columns)
            codes = [
                np.searchsorted(column_edges, next(values)).astype(np.uint8)
                for column_edges in edges
            ]
            for cardinality, category_ids in zip(cardinalities, values, strict=True):
                chunk_ids, offsets = np.divmod(category_ids.astype(int), BINS - 1)
                chunks = range(max(math.ceil(cardinality / (BINS - 1)), 1))
                codes += [
                    np.where(chunk_ids == index, offsets + 1, 0).astype(np.uint8)
                    for index in chunks
                ]
            buffers = [None, pa.py_buffer(np.column_stack(codes).tobytes())]
            return pa.Array.from_buffers(
                pa.binary(len(codes)), len(codes[0]), buffers
            ).cast(pa.binary())

        source_df, exprs = self.encoder.expressions(df)
        names = [
            *_ordered_feature_names(self.encoder),
            *(feature.name for feature in self.encoder.one_hot),
        ]
        inputs = (F.expr(f"double(coalesce({exprs[name]}, 0))") for name in names)
        return source_df.select(
            *quote_identifiers(df.columns), encode_bins(*inputs).alias(CODES)
        )

    @contextmanager
    def training_blocks(
        self, df: DataFrame, key: str, n_rows: int, seed: int, overhead_rows: int
    ) -> Iterator[RDD]:
        """Yield ``df`` as an RDD of binned blocks, cached for the duration of the context.

        Rows are partitioned and sorted by key hash so that floating-point sums do not depend on the
        input layout. Tree training runs many short jobs, so the partition count accounts for
        ``overhead_rows``, the fixed cost of a task expressed as a number of rows.
        """
        row_bytes = len(self.features_per_column) + 16
        block_rows = max(_BLOCK_BYTES // row_bytes, 1)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if buffered := list(batches):
                for batch in (
                    pa.Table.from_batches(buffered)
                    .combine_chunks()
                    .to_batches(block_rows)
                ):
                    arrays = (
                        batch[0].to_numpy(),
                        batch[1].to_numpy(),
                        code_matrix(batch[2]),
                    )
                    yield pa.record_batch(
                        [[array.tobytes()] for array in arrays],
                        names=BinnedBlock._fields,
                    )

        # A power-of-two partition count loads cores evenly without tying the model to the core count.
        target_partitions = max(
            math.sqrt(n_rows / overhead_rows),
            n_rows * row_bytes / _FULL_PARTITION_BYTES,
            1,
        )
        blocks = (
            self.transform(df)
            .selectExpr(
                f"{key_hash(key, 'trees', seed)} AS _hash",
                f"double({TARGET}) AS {TARGET}",
                CODES,
            )
            .repartition(2 ** round(math.log2(target_partitions)), "_hash")
            .sortWithinPartitions("_hash", TARGET, CODES)
            .mapInArrow(pack_blocks, "hashes binary, labels binary, codes binary")
            .rdd.map(_unpack_block)
            .persist(BLOCK_STORAGE)
        )
        try:
            blocks.count()
            yield blocks
        finally:
            blocks.unpersist()


def code_matrix(binned: pa.Array) -> np.ndarray:
    """Convert a non-empty array of binned rows to a bin code matrix of shape (columns, rows)."""
    width = len(binned[0].as_py())
    packed = binned.cast(pa.binary(width))
    codes = np.frombuffer(
        packed.buffers()[1], np.uint8, len(packed) * width, packed.offset * width
    )
    return np.ascontiguousarray(codes.reshape(-1, width).T)


def _unpack_block(packed: Sequence[bytes]) -> BinnedBlock:
    """Deserialize a block, rehashing so that rows with duplicate keys are sampled independently."""
    hashes, labels, codes = map(np.frombuffer, packed, (np.int64, np.float64, np.uint8))
    if np.array_equal(is_positive := labels == 1, labels):
        labels = is_positive
    duplicate_rank = np.arange(len(hashes)) - np.searchsorted(hashes, hashes)
    return BinnedBlock(
        random_words(hashes + duplicate_rank, 1).ravel(),
        labels,
        codes.reshape(-1, len(hashes)),
    )


def _ordered_feature_names(encoder: FeatureEncoder) -> list[str]:
    return [feature.name for feature in (*encoder.numeric, *encoder.ordinal)]


def _compute_bin_edges(values: np.ndarray) -> list[float]:
    """Return midpoints of adjacent distinct values: all if they fit, else those nearest the quantiles."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    edges = []
    if len(distinct) <= BINS:
        return midpoints
    for midpoint, next_rank in zip(
        midpoints, (np.cumsum(counts) - counts / 2)[1:], strict=True
    ):
        if next_rank > (len(edges) + 1) * len(values) / BINS:
            edges.append(midpoint)
    return edges
