"""Pack document pieces into as few training sequences as possible."""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.bin_completion import Solution, complete_bins
from cohortkit.llm.frames import unpack_row, materialize, pack_row
from cohortkit.runtime import records_to_dataframe, get_shuffle_partitions

# Each row assigns the pieces of one `length`, indexed `first` to `last` inclusive, to consecutive
# sequences from `sequence` onward: `copies` pieces per sequence, starting at offset `place`.
_SLOT_SCHEMA = "length bigint, first bigint, last bigint, copies bigint, sequence bigint, place bigint"


def pack_pieces(
    pieces: DataFrame, *, capacity: int, max_steps: int = 10_000
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``pieces`` (doc_id, piece, length).

    The whole table is treated as one bin packing problem. Spark builds a histogram of piece lengths
    (at most ``capacity`` rows), bin completion chooses which lengths to combine (trying at most
    ``max_steps`` patterns), and Spark assigns the pieces to the resulting slots. Sequences are
    numbered from 0, hold at most ``capacity`` tokens and have no gaps.

    Pieces of equal length are assigned in an order determined by doc_id and piece. Every row gets
    its own slot, even with null or duplicate ids. Rows whose length is null or below 1 get nulls; a
    length above ``capacity`` raises ``ValueError``. Existing ``sequence_id`` and ``offset`` columns
    are overwritten, all others pass through, and empty input returns an empty result.
    """
    spark = pieces.sparkSession
    rows = pieces.select(
        F.col("length").cast("bigint"),
        F.pmod(
            F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(spark))
        ).alias("shard"),
        F.monotonically_increasing_id().alias("serial"),
        pack_row(pieces),
    )
    rows = materialize(rows, "pieces")
    shard_counts = materialize(
        rows.filter("length > 0").groupBy("length", "shard").count(), "piece-counts"
    )
    clamped_length = F.least("length", F.lit(capacity + 1))
    histogram = dict(shard_counts.groupBy(clamped_length).agg(F.sum("count")).collect())
    if capacity + 1 in histogram:
        raise ValueError(
            f"Some pieces are longer than the capacity of {capacity} tokens"
        )
    slots = records_to_dataframe(
        spark, _slot_rows(complete_bins(histogram, capacity, max_steps)), _SLOT_SCHEMA
    )

    # Number pieces per shard so that a common length is spread across all tasks, avoiding skew.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    )
    shard_offsets = shard_counts.select(
        "length", "shard", (cumulative_count - F.col("count")).alias("earlier")
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "row.doc_id", "row.piece", "serial"
    )
    numbered = (
        rows.withColumn("number", F.row_number().over(shard_window) - 1)
        .join(shard_offsets, ["length", "shard"], "left")
        .selectExpr("row", "length AS own_length", "earlier + number AS number")
    )
    join_condition = F.expr("own_length = length AND number BETWEEN first AND last")
    return unpack_row(
        numbered.join(F.broadcast(slots), join_condition, "left"),
        {
            "sequence_id": F.expr("sequence + (number - first) div copies"),
            "offset": F.expr("place + (number - first) % copies * length"),
        },
    )


def build_training_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into sequences: sequence_id, token_ids, doc_ids and lengths.

    The piece lengths mark the document boundaries that attention must not cross.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_ids, X'', (so_far, ids) -> concat(so_far, ids)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def _slot_rows(solution: Solution) -> Iterator[dict[str, int]]:
    """Yield one row per distinct length in each packing pattern, regardless of its bin count."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern, n_bins in solution:
        offset = 0
        for length, pieces_per_bin in Counter(pattern).items():
            first_index = assigned_counts[length]
            assigned_counts[length] += pieces_per_bin * n_bins
            piece_range = {
                "first": first_index,
                "last": assigned_counts[length] - 1,
                "copies": pieces_per_bin,
            }
            yield {
                "length": length,
                **piece_range,
                "sequence": sequence_id,
                "place": offset,
            }
            offset += pieces_per_bin * length
        sequence_id += n_bins
