"""Deduplicate lines across documents using a compressed bitmap per document."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import split_batches, concat_ranges, run_start_mask
from cohortkit.llm.frames import let, unpack_row, materialize, pack_row

CHUNK_BYTES = 8 << 20

# "settled" flags occurrences already marked for removal. A null position denotes a per-text placeholder.
_OCCURRENCE_SCHEMA = "high bigint, low bigint, doc_id bigint, version bigint, position int, settled boolean"
_DROPPED_SCHEMA = "doc_id bigint, version bigint, position int"
_TEXT_KEY = ["doc_id", "version"]
_SORT_KEYS = [("high", "ascending"), ("low", "ascending"), ("doc_id", "descending")]


def build_keep_bitmaps(
    docs: DataFrame, *, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Build bitmaps of the lines to keep in ``docs`` (doc_id, text), without shuffling any text.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at least
    ``min_length`` code points that occurs in at least ``min_documents`` documents is kept only in the
    one with the largest doc_id. The 128-bit key hashes are range-partitioned and sorted by document
    and position, so a single streaming pass sees the occurrences to keep first.

    Returns one row per doc_id and ``version`` (the text hash), with n_dropped and ``bitmap``. The
    bitmap is run-length encoded: it lists the zero-based line numbers at which the bit flips, starting
    from "keep". For example, ``[]`` keeps every line and ``[2, 5]`` drops lines 2, 3 and 4.

    A null or empty text is one empty line. Rows with the same doc_id count as one document, but each
    distinct text gets its own bitmap. Rows with a null doc_id are skipped. Texts are never truncated,
    other columns are ignored, and an empty input returns an empty result.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("text").cast("string"),
        _text_version_hash(),
    )
    texts_df = texts_df.filter("doc_id IS NOT NULL")

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", CHUNK_BYTES):
            occurrences = _premark_duplicates(
                _line_occurrences(batch, min_length), min_documents
            )
            yield occurrences
            yield _text_rows(batch, occurrences.schema)

    hashes_df = materialize(
        texts_df.mapInArrow(hash_lines, _OCCURRENCE_SCHEMA), "line-hashes"
    )
    dropped_df = (
        hashes_df.filter("position IS NOT NULL")
        .repartitionByRange("high", "low")
        .sortWithinPartitions("high", "low", F.desc("doc_id"), "position")
        .mapInArrow(
            lambda batches: _find_dropped_lines(batches, min_documents), _DROPPED_SCHEMA
        )
    )
    return (
        dropped_df.union(
            hashes_df.filter("position IS NULL").select(dropped_df.columns)
        )
        .groupBy(*_TEXT_KEY)
        .agg(F.collect_set("position").alias("dropped"))
        .select(
            *_TEXT_KEY,
            F.size("dropped").cast("bigint").alias("n_dropped"),
            _run_boundaries(F.col("dropped")).alias("bitmap"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove the dropped lines from ``text`` in every row of ``docs`` and add n_lines and n_dropped.

    A null text becomes empty. A row keeps all its lines if it has no bitmap or its text changed after
    the bitmap was built. Existing n_lines and n_dropped columns are overwritten; all others pass through.
    """
    nonempty_bitmaps_df = bitmaps.filter("n_dropped > 0").select(
        *_TEXT_KEY, "n_dropped", "bitmap"
    )
    joined_df = docs.select("doc_id", _text_version_hash(), pack_row(docs)).join(
        nonempty_bitmaps_df, _TEXT_KEY, "left"
    )
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    lines = F.split(text, "\n")
    return unpack_row(
        joined_df,
        {
            "text": F.when(F.col("n_dropped") > 0, let(lines, _kept_text)).otherwise(
                text
            ),
            "n_lines": F.size(lines).cast("bigint"),
            "n_dropped": F.coalesce("n_dropped", F.lit(0)),
        },
    )


def _text_version_hash() -> Column:
    return F.xxhash64(F.col("text").cast("string")).alias("version")


def _text_rows(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Return one placeholder row per text, so texts with no dropped lines get a bitmap without a rescan."""
    null_columns = {field.name: pa.nulls(len(batch), field.type) for field in schema}
    return pa.record_batch(null_columns | {name: batch[name] for name in _TEXT_KEY})


def _line_occurrences(batch: pa.RecordBatch, min_length: int) -> pa.RecordBatch:
    lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    keys = (
        keys.take(eligible_indices)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), np.int64)
    positions = concat_ranges(0, pc.list_value_length(lines).to_numpy())
    text_indices = pc.list_parent_indices(lines).take(eligible_indices)
    return pa.record_batch(
        {
            "high": hashes[0::2],
            "low": hashes[1::2],
            **{name: batch[name].take(text_indices) for name in _TEXT_KEY},
            "position": positions[eligible_indices].astype(np.int32),
        }
    )


def _premark_duplicates(
    occurrences: pa.RecordBatch, min_documents: int
) -> pa.RecordBatch:
    """Mark a line as dropped map-side once it is past its first ``min_documents`` documents in a chunk.

    Marked occurrences get a salted key to avoid shuffle skew, so even a line found in every document
    sends rows from only ``min_documents`` documents per chunk to that key's partition.
    """
    rows = occurrences.sort_by(_SORT_KEYS)
    high, low, doc_ids, versions, positions = (
        column.to_numpy() for column in rows.columns
    )
    is_premarked = _document_ranks(rows)[0] > min_documents
    salted_high = (high + doc_ids + versions) * np.int64(0x5851F42D4C957F2D) + positions
    keys = [
        np.where(is_premarked, salted_high, high),
        np.where(is_premarked, ~low, low),
    ]
    return pa.record_batch(
        [*keys, doc_ids, versions, positions, is_premarked],
        [*rows.column_names, "settled"],
    )


def _document_ranks(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's dense document rank within its key, and its key index. Rows must be sorted."""
    high, low, doc_ids = (rows[name].to_numpy() for name in ("high", "low", "doc_id"))
    is_new_key = run_start_mask(high, low)
    key_ids = np.cumsum(is_new_key) - 1
    cumulative_docs = np.cumsum(is_new_key | run_start_mask(doc_ids))
    return cumulative_docs - cumulative_docs[is_new_key][key_ids] + 1, key_ids


def _find_dropped_lines(
    batches: Iterable[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Yield the lines to drop from a stream of sorted occurrences.

    The last key's top-ranked documents and undecided lines are carried over to the next batch.
    """
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        ranks, key_ids = _document_ranks(rows)
        is_common = np.bincount(key_ids, ranks >= min_documents) > 0
        is_premarked = rows["settled"].to_numpy(zero_copy_only=False)
        yield rows.select([*_TEXT_KEY, "position"]).filter(
            is_premarked | (is_common[key_ids] & (ranks > 1))
        )
        carry_mask = run_start_mask(key_ids, ranks) | (
            ~is_common[key_ids] & (ranks > 1)
        )
        carryover = [
            rows.filter(
                carry_mask & (key_ids == key_ids[-1]) & (ranks < max(min_documents, 2))
            )
        ]


def _run_boundaries(positions: Column) -> Column:
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, next_positions)
    ends = F.array_except(next_positions, positions)
    return F.sort_array(F.concat(starts, ends))


def _kept_text(lines: Column) -> Column:
    def slice_kept_runs(bounds: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(bounds) - 2, F.lit(2)),
            lambda i: F.slice(
                lines, bounds[i] + 1, F.greatest(bounds[i + 1] - bounds[i], F.lit(0))
            ),
        )

    bounds = F.concat(F.array(F.lit(0)), "bitmap", F.array(F.size(lines)))
    return F.array_join(F.flatten(let(bounds, slice_kept_runs)), "\n")
