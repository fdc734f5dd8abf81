"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortkit.llm.batches import (
    split_batches,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    utf8_bytes,
)
from cohortkit.llm.frames import broadcast_model

CHUNK_BYTES = 8 << 20

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)

# The byte-level BPE pre-tokenization regex and vocabulary character-to-byte mapping: printable
# Latin-1 characters map to themselves, and characters from U+0100 onward to the remaining bytes.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_CHAR_TO_BYTE = {
    chr(256 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b): b for b in range(256)
}

# Second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def tokenize_pieces(
    docs: DataFrame, tokenizer_file: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``end_id`` to each document and split it into pieces.

    Only documents longer than ``capacity`` tokens are split. The first piece holds the remainder, so
    all others are full. Returns doc_id, piece (zero-based), start (token offset within the
    document), length and token_ids (little-endian unsigned 32-bit integers).

    ``tokenizer_file`` is a ``tokenizers`` JSON file, which is broadcast to the executors. A null or
    empty text yields only the end token. Every row yields its own pieces, even with a null or
    duplicate doc_id. Text is never truncated, other columns are ignored, and empty input returns an
    empty result.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = broadcast_model(docs.sparkSession, TokenEncoder(definition))

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", CHUNK_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_indices = concat_ranges(0, n_pieces)
            ends = (
                doc_lengths[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            token_ids = to_binary_array(
                ids.view(np.uint8),
                lengths_to_offsets(ends - starts) * _TOKEN_ID_DTYPE.itemsize,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "token_ids": token_ids.cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


class TokenEncoder:
    """Produces the same ids as the tokenizer, but encodes each distinct word only once per batch.

    Byte-level BPE never merges across the start of a whitespace run, so each word can be encoded
    independently with its leading whitespace. Merges are applied by ``tiktoken``, which is several
    times faster. Words with special tokens or characters above U+FFFF fall back to the original
    tokenizer, as do entire texts if the tokenizer is not plain byte-level BPE.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.ranks = _merge_ranks(config := json.loads(definition))
        added_token_patterns = (
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self.unusual = "|".join([r"[^\x00-\x{FFFF}]", *added_token_patterns])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self.ranks is None:
            ids, offsets = utf8_bytes(self._by_tokenizer(texts.fill_null("")))
            return ids.view(_TOKEN_ID_DTYPE), offsets // _TOKEN_ID_DTYPE.itemsize
        data, text_offsets = utf8_bytes(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = pc.dictionary_encode(to_binary_array(data, word_offsets))
        unique_words = words.dictionary.cast(pa.large_string())
        needs_fallback = pc.match_substring_regex(unique_words, self.unusual)
        encoded = self._by_ranks(unique_words)
        if needs_fallback.true_count:
            encoded = pc.replace_with_mask(
                encoded,
                needs_fallback,
                self._by_tokenizer(unique_words.filter(needs_fallback)),
            )
        ids, offsets = utf8_bytes(encoded.take(words.indices))
        return (
            ids.view(_TOKEN_ID_DTYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)]
            // _TOKEN_ID_DTYPE.itemsize,
        )

    def _by_ranks(self, words: pa.Array) -> pa.Array:
        return _as_binary(
            map(self._merger.encode_ordinary, words.to_numpy(zero_copy_only=False))
        )

    def _by_tokenizer(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return _as_binary(encode(text).ids for text in texts.to_pylist())

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _as_binary(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return to_binary_array(
        np.array(ids, _TOKEN_ID_DTYPE).view(np.uint8),
        np.array(offsets) * _TOKEN_ID_DTYPE.itemsize,
    )


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order; otherwise return None."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        (config["normalizer"], pre_tokenizer.get("type"), model["type"])
        == (None, "ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"])
            for t in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"].get(token) for token in (*_CHAR_TO_BYTE, *merged_tokens)]
    if None in ids or any(a >= b for a, b in pairwise(ids[len(_CHAR_TO_BYTE) :])):
        return None
    return {
        bytes(map(_CHAR_TO_BYTE.get, token)): model["vocab"][token]
        for token in (*_CHAR_TO_BYTE, *merged_tokens)
    }


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines known to follow non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) & (
        data[1:-1] > ord(" ")
    )
    space_offsets = np.flatnonzero(is_boundary)
    is_boundary[space_offsets[np.isin(data[space_offsets - 2], _WIDE_SPACE_BYTES)]] = (
        False
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
