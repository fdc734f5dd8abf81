"""Block-wise matrix aggregation of numeric rows.

Some statistics are matrix products: a Gram matrix, a Hessian, the sums of many k-means runs. Each
task applies a NumPy function to its rows block by block, and Spark merges the fixed-size results
with a tree reduction, so the driver collects only a few partial results regardless of task count.
"""

import functools
import io
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cohortkit.runtime import cached, checkpoint_to_shared_dir

BlockAggregator = Callable[[np.ndarray], np.ndarray]
PartialMerger = Callable[[np.ndarray, np.ndarray], np.ndarray]

BLOCK_ROWS = 2048
FAN_IN = 32

_PARTIAL_SCHEMA = "part int, partial binary"


def select_as_doubles(rows: DataFrame, expressions: Sequence[str]) -> DataFrame:
    return rows.selectExpr(
        *(f"double({expr}) AS c{i}" for i, expr in enumerate(expressions))
    )


def batch_to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert numeric Arrow columns to a column-major matrix, with nulls as NaN."""
    return np.stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    ).T


def reduce_rows(
    rows: DataFrame,
    expressions: Sequence[str],
    aggregate_fn: BlockAggregator,
    merge_fn: PartialMerger = np.add,
) -> np.ndarray:
    """Aggregate each block and merge the results in one scan. A block has one column per expression."""
    partials_df = _aggregate_partitions(
        select_as_doubles(rows, expressions), _split_into_blocks, aggregate_fn, merge_fn
    )
    num_partitions = partials_df.rdd.getNumPartitions()
    if num_partitions > FAN_IN:
        # Counting partitions already ran any shuffles. Checkpoint so that a new plan does not rerun them.
        partials_df = checkpoint_to_shared_dir(partials_df)
    total = _merge_partials(partials_df, num_partitions, merge_fn)
    return aggregate_fn(np.empty((0, len(expressions)))) if total is None else total


@dataclass(frozen=True)
class RowBlocks:
    """Rows cached as serialized matrix blocks for iterative algorithms."""

    packed: DataFrame
    partitions: int
    width: int

    def total(
        self, aggregate_fn: BlockAggregator, merge_fn: PartialMerger = np.add
    ) -> np.ndarray:
        """Aggregate each block and merge the results in one pass."""
        partials_df = _aggregate_partitions(
            self.packed, _deserialize_blocks, aggregate_fn, merge_fn
        )
        total = _merge_partials(partials_df, self.partitions, merge_fn)
        return aggregate_fn(np.empty((0, self.width))) if total is None else total

    def count(self) -> int:
        return int(self.total(lambda block: np.array(len(block))))


@contextmanager
def cached_blocks(rows: DataFrame, expressions: Sequence[str]) -> Iterator[RowBlocks]:
    """Cache the rows as blocks for the duration of the context. Lost blocks are recomputed from ``rows``."""
    with cached(
        select_as_doubles(rows, expressions).mapInArrow(
            _serialize_blocks, "block binary"
        )
    ) as blocks_df:
        yield RowBlocks(blocks_df, blocks_df.rdd.getNumPartitions(), len(expressions))


def _split_into_blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for start in range(0, batch.num_rows, BLOCK_ROWS):
        yield batch_to_matrix(batch.slice(start, BLOCK_ROWS))


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"block": pa.array(map(_to_bytes, _split_into_blocks(batch)), pa.binary())}
        )


def _deserialize_blocks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (_from_bytes(block.as_py()) for block in batch["block"])


def _to_bytes(values: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, values)
    return buffer.getvalue()


def _from_bytes(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data))


def _aggregate_partitions(
    df: DataFrame,
    read_blocks: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    aggregate_fn: BlockAggregator,
    merge_fn: PartialMerger,
) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            aggregate_fn(block) for batch in batches for block in read_blocks(batch)
        )
        first = next(results, None)
        if first is not None:
            total = functools.reduce(merge_fn, results, first)
            yield from _build_partial_table(
                TaskContext.get().partitionId(), total
            ).to_batches()

    return df.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA)


def _merge_partials(
    partials_df: DataFrame, num_partitions: int, merge_fn: PartialMerger
) -> np.ndarray | None:
    """Merge any partial results in partition order, so floating-point rounding is deterministic."""

    def merge_in_order(table: pa.Table) -> np.ndarray:
        sorted_partials = table.sort_by("part")["partial"]
        return functools.reduce(
            merge_fn, (_from_bytes(partial.as_py()) for partial in sorted_partials)
        )

    def merge_group(group: pa.Table) -> pa.Table:
        return _build_partial_table(group["parent"][0].as_py(), merge_in_order(group))

    while num_partitions > FAN_IN:
        grouped = partials_df.selectExpr("*", f"part div {FAN_IN} AS parent").groupBy(
            "parent"
        )
        partials_df = grouped.applyInArrow(merge_group, _PARTIAL_SCHEMA)
        num_partitions = math.ceil(num_partitions / FAN_IN)
    collected = partials_df.toArrow()
    return merge_in_order(collected) if collected.num_rows else None


def _build_partial_table(part: int, values: np.ndarray) -> pa.Table:
    return pa.table(
        {"part": pa.array([part], pa.int32()), "partial": [_to_bytes(values)]}
    )
