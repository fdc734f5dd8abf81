"""Shared streaming helpers for micro-batch processing, deduplication and running totals."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortkit.functions.expressions import aliased_columns
from cohortkit.runtime import cached
from cohortkit.sources.batch_tables import SNAPSHOT_INTERVAL, MergeTable
from cohortkit.sources.outputs import OutputFolder


def process_available_batches(
    stream_df: DataFrame,
    output: OutputFolder,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each available micro-batch and its ID.

    Progress is checkpointed in the output directory. On restart, Spark replays the unfinished batch
    with the same ID and rows. Batch table writes are idempotent, giving exactly-once semantics.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state as its rows are read, so even a replay must read them.
        with cached(batch_df):
            process_batch(batch_df, batch_id)

    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output.path}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(process_cached_batch)
        .start()
    )
    query.awaitTermination()


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key`` without a watermark, since duplicates can arrive arbitrarily late.

    Spark shuffles all rows with the same key to one task, so each Arrow batch is deduplicated
    before the shuffle to limit skew from hot keys.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "_row", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates(list(key))


def create_totals_table(
    folder: OutputFolder,
    keys: Sequence[str],
    schema: str,
    snapshot_every: int = SNAPSHOT_INTERVAL,
) -> MergeTable:
    """Create a table that sums all non-key columns by key across batches."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in df.columns if name not in keys}
        return df.groupBy(*keys).agg(*aliased_columns(**sum_exprs))

    return MergeTable(folder, schema, sum_by_key, snapshot_every)
