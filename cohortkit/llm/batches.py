"""NumPy helpers for processing Arrow text batches in chunks of bounded size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int,
    max_rows: int = 10_000,
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_bytes`` of ``column``. An oversized value gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            length = int(np.clip(rows_within_limit, 1, max_rows))
            yield batch.slice(start, length)
            start += length


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash per word, hashing each distinct word only once."""
    encoded = pc.dictionary_encode(words.cast(pa.large_binary()))
    distinct_hashes = map(
        xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(distinct_hashes, np.uint64)[encoded.indices.to_numpy()]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        windows += hashes[offset : offset + num_windows]
        windows *= _ODD_MULTIPLIER
        windows ^= windows >> np.uint64(32)
    return windows
