"""Find the word shingles each document shares with any other, ordered by ascending frequency.

Counting every shingle in a corpus is the most expensive step of a similarity join, so shingles are
shuffled as packed arrays instead of rows:

1. Documents are read in *blocks* of bounded size. Each block sends its distinct shingles to the
   *bucket* that owns their hash range, with one entry per shingle regardless of its frequency.
2. Each bucket sums the counts and responds to each block with the shingles that occur at least twice.
3. Each block uses its metadata (the ``roster`` column) to map the responses back to its documents.

Most shingles occur once and are dropped in step 2. No text is shuffled. A larger corpus means more
buckets and shorter messages, so messages are always processed with vectorized column operations.
"""

import io
import math
from collections.abc import Iterable, Iterator, Sized
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cohortkit.llm.batches import (
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_binary_array,
    utf8_bytes,
    window_hashes,
    word_hashes,
)
from cohortkit.runtime import get_shuffle_partitions

BLOCK_TEXT_BYTES = 6 << 20
BUCKET_TEXT_BYTES = 12 << 20

# For each shingle, `holders` stores the index of its document within the block, or the negated
# document count if several documents contain it.
_MESSAGE_SCHEMA = pa.schema(
    [("block", pa.int64()), ("bucket", pa.int64())]
    + [(name, pa.binary()) for name in ("shingles", "holders", "counts", "roster")]
)
_ARRAY_TYPES = {"shingles": np.uint64, "holders": np.int16, "counts": np.float32}
_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint binary, shared array<bigint>"
)


def shared_shingles(
    docs: DataFrame, width: int, min_shared_ratio: Fraction
) -> DataFrame:
    """Return doc_id, n_shingles, fingerprint and shared for each row of ``docs``.

    ``fingerprint`` is a 128-bit hash of the full shingle set. ``shared`` lists the hashes of the
    shingles that also occur in other documents, in a global order: by count, then by hash. It is
    empty if they make up less than ``min_shared_ratio`` of the set, and may be empty for all but the
    smallest doc_id per fingerprint. Rows with a null doc_id get a size and fingerprint, but an empty
    ``shared``.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        2 * get_shuffle_partitions(docs.sparkSession),
        math.ceil(text_bytes / BUCKET_TEXT_BYTES),
    )

    def emit_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(
            split_batches(batches, "text", BLOCK_TEXT_BYTES), first_block
        ):
            yield from _build_messages(block, batch, width, n_buckets).to_batches()

    # Sort so that a retried task produces identical blocks.
    return (
        texts.sortWithinPartitions(F.asc_nulls_last("doc_id"), "text")
        .mapInArrow(emit_messages, from_arrow_schema(_MESSAGE_SCHEMA))
        .groupBy("bucket")
        .applyInArrow(_build_responses, from_arrow_schema(_MESSAGE_SCHEMA))
        .groupBy("block")
        .applyInArrow(
            lambda messages: _assemble_block_sets(messages, min_shared_ratio),
            _SHINGLE_SET_SCHEMA,
        )
    )


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes.

    A non-blank text with fewer than ``width`` words yields a single shingle.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(word_lists.flatten(), "")
    lengths = np.bincount(
        pc.list_parent_indices(word_lists).filter(is_word), minlength=len(texts)
    )
    offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], lengths)] = word_hashes(
        word_lists.flatten().filter(is_word)
    )
    hashes = window_hashes(padded, width)
    ends = np.where(lengths > 0, offsets[1:] - width + 1, offsets[:-1])
    sorted_shingles = (np.sort(hashes[start:end]) for start, end in zip(offsets, ends))
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def _build_messages(
    block: int, batch: pa.RecordBatch, width: int, n_buckets: int
) -> pa.Table:
    sets = shingle_sets(batch["text"], width)
    fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    sizes = np.array([len(shingles) for shingles in sets])
    _, unique_indices = np.unique(np.array(fingerprints, "V16"), return_index=True)
    shingles = np.concatenate([sets[i] for i in unique_indices])
    order = np.argsort(shingles)
    shingles, doc_indices = (
        shingles[order],
        np.repeat(unique_indices.astype(np.int16), sizes[unique_indices])[order],
    )
    run_starts = np.flatnonzero(run_start_mask(shingles))
    counts = np.diff(run_starts, append=len(shingles))

    is_repeated = np.repeat(counts > 1, counts)
    metadata_buffer = io.BytesIO()
    np.savez(
        metadata_buffer,
        ids=batch["doc_id"].fill_null(0).to_numpy(),
        nameless=batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
        sizes=sizes,
        fingerprints=np.array(fingerprints, "V16"),
        shingles=shingles[is_repeated],
        holders=doc_indices[is_repeated],
    )
    metadata_message = _as_messages(
        block=[block], bucket=[-1 - block], roster=[metadata_buffer.getvalue()]
    )

    shingles, doc_indices = shingles[run_starts], np.where(
        counts > 1, -counts, doc_indices[run_starts]
    )
    bucket_ids = (shingles >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    arrays = _pack_arrays(
        np.append(starts, len(shingles)), shingles=shingles, holders=doc_indices
    )
    bucket_messages = _as_messages(
        block=np.full(len(starts), block), bucket=bucket_ids[starts], **arrays
    )
    return pa.concat_tables([metadata_message, bucket_messages])


def _build_responses(messages: pa.Table) -> pa.Table:
    if messages["roster"].null_count == 0:
        return messages
    shingles = _unpack_array(messages, "shingles")
    doc_indices = _unpack_array(messages, "holders")
    _, inverse = np.unique(shingles, return_inverse=True)
    counts = np.bincount(inverse, np.maximum(-doc_indices, 1))[inverse]
    offsets = lengths_to_offsets(
        pc.binary_length(messages["shingles"]).to_numpy() // shingles.itemsize
    )
    shared = np.flatnonzero(counts > 1)
    lengths = np.diff(np.searchsorted(shared, offsets))
    non_empty = np.flatnonzero(lengths)
    payload = {
        "shingles": shingles[shared],
        "holders": doc_indices[shared],
        "counts": counts[shared],
    }
    arrays = _pack_arrays(lengths_to_offsets(lengths[non_empty]), **payload)
    return _as_messages(block=messages["block"].take(non_empty), **arrays)


def _assemble_block_sets(messages: pa.Table, min_shared_ratio: Fraction) -> pa.Table:
    metadata = dict(np.load(io.BytesIO(messages["roster"].drop_null()[0].as_py())))
    shingles, doc_indices, counts = (
        _unpack_array(messages, name) for name in _ARRAY_TYPES
    )
    hash_order = np.argsort(shingles)
    repeated_entries = hash_order[
        np.searchsorted(shingles[hash_order], metadata["shingles"])
    ]
    entries = np.concatenate([np.flatnonzero(doc_indices >= 0), repeated_entries])
    doc_indices = np.concatenate([doc_indices[doc_indices >= 0], metadata["holders"]])

    sizes = metadata["sizes"]
    n_shared = np.bincount(doc_indices, minlength=len(sizes))
    is_candidate = (
        n_shared * min_shared_ratio.denominator >= sizes * min_shared_ratio.numerator
    )
    is_candidate &= ~metadata["nameless"]
    entries = entries[is_candidate[doc_indices]]
    doc_indices = doc_indices[is_candidate[doc_indices]]
    entries = entries[np.lexsort((shingles[entries], counts[entries], doc_indices))]
    offsets = lengths_to_offsets(n_shared * is_candidate).astype(np.int32)
    return pa.table(
        {
            "doc_id": pa.array(metadata["ids"], mask=metadata["nameless"]),
            "n_shingles": sizes,
            "fingerprint": pa.array(metadata["fingerprints"].tolist(), pa.binary()),
            "shared": pa.ListArray.from_arrays(
                offsets, shingles[entries].view(np.int64)
            ),
        }
    )


def _as_messages(**columns: Sized) -> pa.Table:
    null_columns = {
        field.name: pa.nulls(len(columns["block"]), field.type)
        for field in _MESSAGE_SCHEMA
    }
    return pa.table(null_columns | columns, schema=_MESSAGE_SCHEMA)


def _pack_arrays(offsets: np.ndarray, **arrays: np.ndarray) -> dict[str, pa.Array]:
    """Split each array at ``offsets`` and encode the slices as binary values.

    Values are stored as byte planes so that the high bytes of sorted or small numbers compress well.
    """
    columns = {}
    for name, values in arrays.items():
        dtype = np.dtype(_ARRAY_TYPES[name])
        raw_bytes = values.astype(dtype).view(np.uint8)
        data = np.empty_like(raw_bytes)
        for plane, indices in enumerate(_byte_plane_indices(offsets, dtype.itemsize)):
            data[indices] = raw_bytes[plane :: dtype.itemsize]
        columns[name] = to_binary_array(data, offsets * dtype.itemsize).cast(
            pa.binary()
        )
    return columns


def _unpack_array(messages: pa.Table, name: str) -> np.ndarray:
    """Decode column ``name`` of all messages into one flat array."""
    dtype = np.dtype(_ARRAY_TYPES[name])
    data, offsets = utf8_bytes(messages[name].combine_chunks())
    planes = [
        data[indices]
        for indices in _byte_plane_indices(offsets // dtype.itemsize, dtype.itemsize)
    ]
    return np.stack(planes, axis=1).ravel().view(dtype)


def _byte_plane_indices(offsets: np.ndarray, itemsize: int) -> Iterator[np.ndarray]:
    """Yield the packed-buffer indices of every number's first byte, then its second, and so on."""
    lengths = np.diff(offsets)
    base_indices = concat_ranges(offsets[:-1] * itemsize, lengths)
    strides = np.repeat(lengths, lengths)
    return (base_indices + plane * strides for plane in range(itemsize))
